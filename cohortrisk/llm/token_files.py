"""Token ids of a corpus in ORC files that readers can open in parallel.

ORC stores the ids as run-length encoded integers in stripes, with row indexes
and Bloom filters on the document id, so that a reader takes stripes in
parallel and a look-up of a few documents skips most of them. Files hold
documents in ascending id order, and so do the files one after another by
``shard``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.llm.tokens import word_ids
from cohortrisk.sources.sinks import stage_table

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", control_tokens: bool = True
) -> None:
    """Write ``shard, doc_id, ids`` of every whole text to new ORC files at ``path``.

    Each document ends with ``end_id``, also an empty or null one. Rows that
    share an id are separate documents in no fixed order; null ids come first. A
    control token spelled out in a text becomes that token; without
    ``control_tokens`` it stays text, so that no document can insert one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer, control_tokens), end_id.to_bytes(4, "little")
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                ids = [i + end for i in encoder.encode(part["text"].to_pylist())]
                bounds = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(bounds), values)})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, "doc_id long, ids array<int>")
    rows.select(F.spark_partition_id().alias("shard"), "doc_id", "ids").write.options(**ORC_OPTIONS).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the given documents; stripes without them are skipped."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus's row of ids, read from the files.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids of all documents
    before it, its own number with the end id, and their checksum as
    little-endian unsigned 32-bit integers. Files without rows give none.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds = lists.offsets.to_numpy()
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4").view(np.uint8)
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.record_batch(
                {"shard": batch["shard"], "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(bounds).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())}
            )

    rows = spark.read.orc(path).select("shard", "doc_id", "ids")
    spans = stage_table(rows.mapInArrow(digest, "shard int, doc_id long, n_tokens long, ids_crc32 long"), "token-spans")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = spans.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before.orderBy("shard")), F.lit(0)).alias("first"))
    own = F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("doc_id")), F.lit(0))
    return spans.join(shards, "shard").select("doc_id", (F.col("first") + own).alias("start"), "n_tokens", "ids_crc32")
