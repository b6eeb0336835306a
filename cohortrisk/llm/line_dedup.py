"""Remove the lines that a site repeats on many of its pages.

Menus, footers and notices are boilerplate of their site, not of the web, so a
line is judged by the share of its own host's pages that contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a page that hold no text to read.
HIDDEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"
#: Pages of a host that one task cleans, about; a larger host is dealt out.
HOST_PAGES = 10_000
#: Tags that stand within a line; all others end it.
WITHIN_LINES = "a|abbr|b|code|em|i|small|span|strong|sub|sup|u"


def html_text(html: str) -> Column:
    """Text of a raw page with one line for each block of it."""
    shown = F.regexp_replace(html, HIDDEN, "\n")
    return F.regexp_replace(F.regexp_replace(shown, rf"(?i)</?(?:{WITHIN_LINES})(?:\s[^>]*)?>", ""), "<[^>]*>", "\n")


def host(url: str) -> Column:
    """Lower-case host of a URL, null where there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate_lines(pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 2) -> DataFrame:
    """``page_id, host, text`` without the boilerplate lines of each host.

    A line, trimmed of white space, is dropped when at least ``min_pages``
    pages of its host and more than ``max_ratio`` of them contain it. Two pages
    tell a repeated line from a single one, also on a small host. Repeats within
    a page count once. Returns ``page_id, host, n_lines, n_dropped,
    text`` for each row: the lines left, in order, without empty ones. Pages
    without a host keep all their lines; null texts count as empty.
    """
    trimmed = F.transform(F.split("text", r"[\r\n]+"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    lines = F.coalesce(F.filter(trimmed, lambda line: line != ""), F.array().cast("array<string>"))
    split = pages.select("page_id", "host", lines.alias("lines"))
    on_pages = split.where("host is not null").select("host", F.explode(F.array_distinct("lines")).alias("line"))
    totals = split.where("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    often = on_pages.groupBy("host", F.xxhash64("line").alias("line")).agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    # at most (lines of an average page) / max_ratio lines for each host, repeated for each part of a large one
    parts = F.ceil(F.col("pages") / HOST_PAGES).cast("int")
    boilerplate = (
        often.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy(F.col("host").alias("of_host"), parts.alias("parts")).agg(F.collect_list("line").alias("boilerplate"))
        .select("of_host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"), "boilerplate")
    )
    # at most one row for every HOST_PAGES pages
    large = F.broadcast(totals.where(F.col("pages") > HOST_PAGES).select(F.col("host").alias("large"), parts.alias("parts")))
    split = split.join(large, F.col("host") == F.col("large"), "left")
    split = split.withColumn("part", F.pmod(F.xxhash64("page_id", "lines"), F.coalesce("parts", F.lit(1))).cast("int"))
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("boilerplate", F.xxhash64(line)), F.lit(False)))
    return (
        split.join(boilerplate, (F.col("host") == F.col("of_host")) & (F.col("part") == F.col("of_part")), "left")
        .select("page_id", "host", F.size("lines").alias("n_lines"), left.alias("left"))
        .select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"), F.array_join("left", "\n").alias("text"))
    )
