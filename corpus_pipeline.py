"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, written as a table
in between, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.llm.exact_dedup import drop_exact_duplicates
from cohortrisk.llm.mixing import mix_documents
from cohortrisk.llm.ngram_join import drop_similar_texts
from cohortrisk.llm.packing import pack_documents
from cohortrisk.llm.tokens import vocabulary
from cohortrisk.llm.toxicity import score_toxicity, train_toxicity
from cohortrisk.sources.sinks import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, model, score_col="__toxicity", flag_col="__is_toxic")
    return scored.where("not __is_toxic").drop("__toxicity", "__is_toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal ones."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles or more."""
    return drop_similar_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
