"""Pack documents into as few training sequences as possible.

Only the number of pieces of each length is needed to plan: best-fit over these
counts, longest first, says how many sequences hold which lengths at which
offsets. Pieces then take the planned slots by their rank within their length,
so neither the plan nor the driver sees a document.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.llm.tokens import word_ids
from cohortrisk.sources.sinks import stage_table

_PIECE = "task int, doc_id long, piece int, start long, length long, ids_crc32 long, own_rank long"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Returns runs of slots ``(length, first_rank, slots, first_sequence,
    offset)``: pieces of consecutive ranks lie at the same offset of
    consecutive sequences.
    """
    runs, opened = [], 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, sequences)
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                room = rooms[at]
                first, n = free[room].pop()
                if not free[room]:
                    del rooms[at]
            each = min(left, room // length)
            filled = min(n, left // each)
            for k in range(each):
                runs.append((length, rank, filled, first, capacity - room + k * length))
                rank += filled
            left -= each * filled
            for rest, begin, many in ((room - each * length, first, filled), (room, first + filled, n - filled)):
                if many and rest == capacity:
                    # the last new sequence takes fewer pieces than the others
                    runs += [(length, rank + k, 1, begin, k * length) for k in range(left)]
                    rest, rank, left = capacity - left * length, rank + left, 0
                if many and rest:
                    if not free[rest]:
                        insort(rooms, rest)
                    free[rest].append((begin, many))
    return runs


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", control_tokens: bool = True
) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A document is its ids and ``end_id``; null texts count as empty, so each
    row has one piece at least. Only documents longer than ``capacity`` are
    cut. Rows that share an id are packed separately. A control token spelled out
    in a text becomes that token; without ``control_tokens`` it stays text, so that
    no document can insert one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, task = word_ids(tokenizer, control_tokens), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        names = [f.split(" ")[0] for f in _PIECE.split(", ")]
        kinds = [pa.int32() if f.endswith(" int") else pa.int64() for f in _PIECE.split(", ")]
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((task, doc, k, at // 4, len(own) // 4, zlib.crc32(own), seen[len(own)]))
                        seen[len(own)] += 1
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stage_table(texts.mapInArrow(cut, _PIECE), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "task"]).withColumn("rank", F.col("first") + F.col("own_rank"))

    histogram = {length: n for length, n in counts.groupBy("length").agg(F.sum("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), "slot_length long, first_rank long, slots long, first_sequence long, offset long"
    )
    taken = F.col("rank") - F.col("first_rank")
    # at most about `capacity` lengths and a few runs for each, however many documents there are
    return ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (taken >= 0) & (taken < F.col("slots"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + taken).alias("sequence_id"), "offset"
    )
