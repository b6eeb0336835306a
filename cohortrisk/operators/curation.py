"""Curated event table: the latest delivered version of every record.

Deliveries re-send records with corrections under the same natural key
(subject id, record number) and a later load time. The curated table keeps,
per key, the rows of the greatest load time, exact repeats once. Because that
is a maximum per key, merging is idempotent, commutative and associative:
merging a delivery twice, or deliveries in any order, gives the same table,
and a later version always replaces an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.operators.sizing import counted
from cohortrisk.sources.roles import col, require_columns

RECORD_KEY = ("USUBJID", "AESEQ")
VERSION_COL = "LOADTS"
# Most keys of a delivery that are sent to every task of a merge.
DELIVERED_KEYS = 4_000_000
# Bits of the map that tells which records came more than once; a power of two.
MARKS = 1 << 27


def latest_versions(
    events: DataFrame, key: Sequence[str] = RECORD_KEY, version_col: str = VERSION_COL
) -> DataFrame:
    """Rows carrying their key's greatest ``version_col``, exact repeats once.

    Whole rows are shuffled once, by the key. Each key's rows are sorted with the
    latest version first and equal rows side by side, so one pass finds both what
    is outdated and what is a repeat. Keys match NULL-safely.
    """
    key = list(key)
    require_columns(events, [*key, version_col], "event")
    rest = [c for c in events.columns if c not in (*key, version_col)]
    record = Window.partitionBy(*[col(k) for k in key]).orderBy(col(version_col).desc(), *[col(c) for c in rest])
    # plain columns only: a struct of them would travel with every row
    before = {c: f"_before{i}" for i, c in enumerate([version_col, *rest])}
    ranked = events.withColumns({"_latest": F.first(col(version_col)).over(record)} | {b: F.lag(col(c)).over(record) for c, b in before.items()})
    repeated = reduce(and_, [F.col(b).eqNullSafe(col(c)) for c, b in before.items()])
    return ranked.where((col(version_col) == F.col("_latest")) & ~repeated).select(*[col(c) for c in events.columns])


def curate(events: DataFrame, key: Sequence[str] = RECORD_KEY, version_col: str = VERSION_COL) -> DataFrame:
    """The rows of :func:`latest_versions`, found without moving records that came only once.

    Hashes of the keys are counted first. Those that occur again set bits in a map of
    bounded size, which every task gets, and only rows whose bit is set are shuffled.
    A bit that different keys share makes a few more rows move, no more.
    """
    require_columns(events, [*key, version_col], "event")
    hashed = F.xxhash64(*[col(k) for k in key])
    again = events.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    place = F.col("_hash").bitwiseAND(F.lit(MARKS - 1))
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, CAST(_hash & 63 AS INT))")
    marks = again.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = events.withColumn("_hash", hashed).join(F.broadcast(marks), word == F.col("_word"), "left")
    moved = F.coalesce(F.col("_bits").bitwiseAND(bit), F.lit(0)) != 0
    rows = [col(c) for c in events.columns]
    once = marked.where(~moved & col(version_col).isNotNull()).select(*rows)
    return once.union(latest_versions(marked.where(moved).select(*rows), key, version_col))


def merge_delivery(
    curated: DataFrame,
    delivery: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    version_col: str = VERSION_COL,
) -> DataFrame:
    """Curated table after merging one delivery into it.

    A delivered row replaces the curated rows of its key only when its
    version is later; rows of an equal version are kept side by side, and a
    delivery already merged changes nothing. A column that only one of them has
    is NULL in the other's rows.

    ``curated`` holds latest versions only, so most of its rows stay as they are:
    those whose key the delivery lacks. They are told by a hash of the key and don't
    move. A hash that different keys share only makes a few more rows be merged.
    """
    both = curated.unionByName(delivery, allowMissingColumns=True)
    hashed = F.xxhash64(*[col(k).cast(both.schema[k].dataType) for k in key])
    delivered, small = counted(delivery.select(hashed.alias("_delivered")).distinct(), DELIVERED_KEYS)
    if not small:
        return latest_versions(both, key, version_col)
    same = hashed == F.col("_delivered")
    met, rest = (curated.join(F.broadcast(delivered), same, how) for how in ("left_semi", "left_anti"))
    merged = latest_versions(met.unionByName(delivery, allowMissingColumns=True), key, version_col)
    return rest.unionByName(merged, allowMissingColumns=True)
