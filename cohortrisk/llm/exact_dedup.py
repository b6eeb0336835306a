"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after ASCII white space is deleted.
Each distinct text lives in the bucket that a directory names for the leading
bits of its hash. The directory doubles, and overfull buckets split, until each
bucket holds a bounded number of texts. A bucket's owner task chains the texts
of equal hash and compares their bytes, and writes the entries to the shared
folder. Copies that meet in one input batch travel as one text with a list of
ids, so that a text with very many copies does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.row_ids import ROW_ID, with_row_ids
from cohortrisk.sources.sinks import stage_table

#: The directory has at most 2**MAX_DEPTH entries.
MAX_DEPTH = 20
_ENTRY = "bucket int, key long, text binary, ids array<long>, chars array<int>"
_LINK = "bucket int, key long, chain int, ids array<long>, best_chars int, best_id long, text_sha256 string"


def normalise(text: bytes | None) -> bytes:
    """The text without ASCII white space; null counts as empty."""
    return (text or b"").translate(None, b" \t\n\v\f\r")


def text_key(text: bytes) -> int:
    """64-bit hash whose leading bits choose the bucket."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest())


def grow_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each hash prefix, given the number of texts by the finest prefix.

    The length of ``counts`` and of the result are powers of two. Buckets that
    hold more than ``capacity`` texts split until prefixes are exhausted.
    """
    directory, buckets = np.zeros(1, np.int32), 1
    while len(directory) < len(counts):
        load = np.bincount(np.repeat(directory, len(counts) // len(directory)), counts, buckets)
        full = load > capacity
        if not full.any():
            break
        directory = np.repeat(directory, 2)
        upper = np.flatnonzero((np.arange(len(directory)) % 2 == 1) & full[directory])
        directory[upper] = buckets + np.arange(len(upper), dtype=np.int32)
        buckets += len(upper)
    return directory


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_texts: int = 1000) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row:
    of equal texts the row with the most code points stays, then the smallest
    id, and a row without an id only if no other can. Rows that share an id and
    a text are marked alike. Null texts equal empty ones; ids are integers; an
    empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        F.col(text_col).cast("binary").alias("text"),
    )
    rows = docs.count()
    depth = min(MAX_DEPTH, max(4, int(np.log2(rows / bucket_texts + 1)) + 4))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << depth, np.int64)
        for batch in batches:
            keys = {text_key(normalise(t)) for t in batch["text"].to_pylist()}
            found += np.bincount([k >> 64 - depth for k in keys], minlength=1 << depth)
        slots = np.flatnonzero(found)
        yield pa.record_batch({"slot": pa.array(slots, pa.int64()), "n": pa.array(found[slots])})

    slots = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << depth)
    for slot, n in slots.collect():
        counts[slot] = n
    directory = grow_directory(counts, max(bucket_texts, 2 * rows >> MAX_DEPTH))
    bits = len(directory).bit_length() - 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for doc, chars, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "chars", "text")), strict=True):
                groups[normalise(text)].append((doc, chars))
            out = []
            for text, members in groups.items():
                key = text_key(text)
                ids, chars = zip(*members, strict=True)
                out.append((int(directory[key >> 64 - bits]), key - (1 << 63), text, ids, chars))
            yield _batch(out, _ENTRY)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, chained = None, []  # texts of the current hash and their entries
        for batch in batches:
            out = []
            for bucket, key, text, ids, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    current, chained = key, []
                place = next((i for i, (known, *_) in enumerate(chained) if known == text), len(chained))
                if place == len(chained):
                    chained.append((text, hashlib.sha256(text).hexdigest()))
                most, known, best = max((c, i is not None, -(i or 0)) for c, i in zip(chars, ids, strict=True))
                out.append((bucket, key, place, ids, most, -best if known else None, chained[place][1]))
            yield _batch(out, _LINK)

    entries = texts.mapInArrow(gather, _ENTRY).repartition("bucket").sortWithinPartitions("bucket", "key")
    index = stage_table(entries.mapInArrow(chain, _LINK), "text-index")
    groups = index.groupBy("key", "chain").agg(
        F.max(F.struct("best_chars", -F.col("best_id"))).alias("best"), F.sum(F.size("ids")).alias("group_size")
    )
    return (
        index.join(groups, ["key", "chain"])
        .select(F.explode("ids").alias("doc_id"), (-F.col("best.col2")).alias("keep_id"), "group_size", "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.record_batch({n: pa.array(c, kinds[k]) for (n, k), c in zip(fields, columns, strict=True)})


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct text, all columns as they are, also where ids are null or repeated."""
    rows = with_row_ids(docs, id_col, text_col)
    kept = exact_duplicates(rows, ROW_ID, text_col).where("kept").select(F.col("doc_id").alias("__kept_id"))
    return rows.join(kept, rows[ROW_ID] == F.col("__kept_id"), "left_semi").drop(ROW_ID)
