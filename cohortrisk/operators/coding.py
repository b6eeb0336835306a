"""Suggested codes for uncoded events, from how the same wording was coded elsewhere."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortrisk.sources.roles import require_columns


def plain_wording(text: str) -> str:
    """A reported term without accents, case, punctuation and extra spaces."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[\W_]+", " ", letters.lower()).strip()


@F.pandas_udf(StringType())
def _wording(terms: pd.Series) -> pd.Series:
    return terms.map(plain_wording, na_action="ignore")


def with_wording(records: DataFrame) -> DataFrame:
    """Event records with ``wording``; NULL without a term. Each different term is normalised once."""
    terms = records.select(F.col("AETERM").alias("_term")).where("_term is not null").distinct()
    terms = terms.withColumn("wording", _wording("_term"))
    return records.join(terms, records["AETERM"] == terms["_term"], "left").drop("_term")


def code_suggestions(records: DataFrame, number: str | None = None) -> DataFrame:
    """The preferred term that most coded records of each uncoded wording carry.

    ``records`` has ``wording`` and ``AEDECOD``; a row stands for as many records as
    the column ``number`` says, or for one. Output ``wording, n_uncoded,
    n_coded, suggested_term, n_agree``: no suggestion where no record was coded or
    several terms are equally frequent.
    """
    require_columns(records, ["wording", "AEDECOD"], "event")
    counts = records.where("wording <> ''").groupBy("wording", "AEDECOD").agg(F.sum(number or F.lit(1)).alias("_n"))
    coded = F.when(F.col("AEDECOD") != "", F.col("_n"))
    ranked = counts.withColumn("_coded", coded).withColumn("_most", F.max("_coded").over(Window.partitionBy("wording")))
    first = F.col("_coded") == F.col("_most")
    found = ranked.groupBy("wording").agg(
        F.coalesce(F.sum(F.when(F.col("AEDECOD").isNull(), F.col("_n"))), F.lit(0)).alias("n_uncoded"),
        F.coalesce(F.sum("_coded"), F.lit(0)).alias("n_coded"),
        F.count(F.when(first, F.lit(1))).alias("_firsts"),
        F.max(F.when(first, F.col("AEDECOD"))).alias("_term"),
        F.max("_most").alias("_most"),
    )
    clear = F.col("_firsts") == 1
    return found.where("n_uncoded > 0").select(
        "wording", "n_uncoded", "n_coded", F.when(clear, F.col("_term")).alias("suggested_term"), F.when(clear, F.col("_most")).otherwise(F.lit(0)).alias("n_agree")
    )
