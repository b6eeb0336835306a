"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes the session and the folder. ``documents`` holds ``doc_id, text,
source``, ``labels`` holds ``doc_id, toxic``, ``pages`` holds ``page_id, url,
html`` and ``embeddings`` holds ``vec_id, embedding, label``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm import toxicity
from cohortrisk.llm.clustering import cluster_vectors
from cohortrisk.llm.embedding_dedup import near_duplicate_embeddings
from cohortrisk.llm.exact_dedup import exact_duplicates
from cohortrisk.llm.impact_search import nearest_rows
from cohortrisk.llm.language_model import score_texts
from cohortrisk.llm.line_dedup import drop_boilerplate_lines, host, html_text
from cohortrisk.llm.mixing import mixing_plan
from cohortrisk.llm.ngram_join import similar_texts
from cohortrisk.llm.packing import pack_documents
from cohortrisk.llm.passage_dedup import remove_repeated_passages
from cohortrisk.llm.token_files import token_spans, write_token_files
from cohortrisk.llm.tokens import vocabulary
from cohortrisk.sources.sinks import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return score_texts(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a training run reads the documents of all sources."""
    return mixing_plan(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary())


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur again."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def site_boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each web page without the lines that its site repeats."""
    pages = _table(spark, folder, "pages")
    return drop_boilerplate_lines(pages.select("page_id", host("url").alias("host"), html_text("html").alias("text")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles or more."""
    return similar_texts(_table(spark, folder, "documents"), width=4, percent=85)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return near_duplicate_embeddings(_table(spark, folder, "embeddings"), min_cosine=0.93)


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files to the shared folder and report where each document lies in them."""
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_token_files(_table(spark, folder, "documents"), path, vocabulary())
    return token_spans(spark, path)


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal documents stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters, with their distances to the centroids."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, a report on what a search would return."""
    return nearest_rows(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
