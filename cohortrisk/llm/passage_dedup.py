"""Remove the passages that occur more than once in a corpus.

Two equal stretches of text also agree on their smallest ``GRAM``-byte hash, so
each stretch is filed under that hash, its anchor. Only stretches whose anchor
occurs again can be repeated. Stretches that are equal throughout, found by
two 64-bit hashes, stand for each other, so a passage with very many copies is one
piece of text. Different pieces are gathered by anchor and put in order by a
two-stage suffix sort: suffixes smaller than their successor are sorted
directly, all others follow from them in one scan of the buckets of first
bytes. Neighbours in that order with a long enough common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.row_ids import ROW_ID, ids_differ, in_row_ids
from cohortrisk.llm.words import mix, powers
from cohortrisk.sources.sinks import stage_table

GRAM = 32
#: Bytes whose anchors are found at a time; a place among them fits 20 bits.
PART = 1 << 20
#: Bytes of gathered text that are sorted together, unless one anchor has more.
SORTED = 1 << 20
#: Different stretches compared at a time; anchors with more are dealt out as pairs of blocks.
BLOCK = 20_000


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of stretches of ``length`` bytes with the same anchor.

    Returns the text's number, the first start, the number of starts, the
    anchor and two hashes of all bytes of each run. Texts together hold ``PART`` bytes at most.
    """
    joined = memoryview(b"".join(texts))
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    power, inverse = powers(PART)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * power[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    place = np.uint64(PART - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    starts = len(data) - length + 1
    least = np.minimum(least[:starts], least[width - size : width - size + starts])
    text = np.searchsorted(ends, np.arange(starts), side="right")
    inside = np.arange(starts) + length <= ends[text]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    number = np.diff(first, append=starts)
    first, number = first[inside[first]], number[inside[first]]
    begin = np.concatenate([[0], ends[:-1]])
    anchor = grams[(least[first] & place).astype(np.int64)]
    after = first + number + length - 1
    content = mix((sums[after] - sums[first]) * inverse[first]) + number.astype(np.uint64)
    spans = zip(first.tolist(), after.tolist(), strict=True)
    second = np.fromiter((xxhash.xxh3_64_intdigest(joined[start:end]) for start, end in spans), np.uint64, len(first))
    return text[first], first - begin[text[first]], number, anchor.view(np.int64), content.view(np.int64), second.view(np.int64)


def suffix_order(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places of ``text`` in order of what follows, as far as ``depth`` bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    after = np.append(data, -1)[ends + 1]
    smaller = np.repeat(data[ends] < after, np.diff(ends, prepend=-1))  # than their successor
    # the others follow from a chain of successors that ends at a smaller one
    stops = np.append(np.flatnonzero(smaller), len(data))
    until = stops[np.searchsorted(stops, np.flatnonzero(wanted))]
    change = np.bincount(np.flatnonzero(wanted), minlength=len(data) + 2) - np.bincount(until + 1, minlength=len(data) + 2)
    needed = np.cumsum(change)[: len(data) + 1] > 0
    direct = np.flatnonzero(smaller & needed[:-1]).tolist()
    keys = [text[i : i + depth] for i in direct]
    direct = np.array(direct, np.int64)[sorted(range(len(keys)), key=keys.__getitem__)] if direct else np.zeros(0, np.int64)
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induced(scanned: np.ndarray) -> np.ndarray:
        """Predecessors of scanned places, less those sorted directly."""
        before = scanned[scanned > 0] - 1
        return before[needed[before] & ~smaller[before]]

    order, scanned = [], np.array([len(data)])
    for byte in range(-1, 256):
        if byte >= 0:
            own = [np.concatenate([*waiting[byte], np.zeros(0, np.int64)])]
            while len(own[-1]):  # runs of one byte stay in its bucket
                before = induced(own[-1])
                own.append(before[data[before] == byte])
            scanned = np.concatenate([*own, direct[byte]])
            order.append(scanned)
        later = induced(scanned)
        later = later[data[later] > byte]
        later = later[np.argsort(data[later], kind="stable")]
        for part in np.split(later, np.flatnonzero(np.diff(data[later])) + 1):
            if len(part):
                waiting[data[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated_starts(pieces: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the ``length`` bytes from each start also start elsewhere in the pieces."""
    if not pieces:
        return []
    text = b"".join(pieces)
    ends = np.cumsum([len(p) for p in pieces])
    wanted = np.ones(len(text), bool)
    for end in ends.tolist():
        wanted[max(0, end - length + 1) : end] = False
    order = suffix_order(text, wanted, length)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.arange(len(order) - 1)
    for k in (*range(0, length - 7, 8), length - 8):  # common prefixes of neighbours, eight bytes at a time
        same = same[words[order[same] + k] == words[order[same + 1] + k]]
    found = np.zeros(len(text), bool)
    found[order[same]] = found[order[same + 1]] = True
    return [found[end - len(p) : end - length + 1] for p, end in zip(pieces, ends.tolist(), strict=True)]


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def run(held):
        text, start, number, anchor, content, second = anchors([t for _, _, t in held], length)
        docs, begin = (np.array([h[k] for h in held], np.int64) for k in (0, 1))
        columns = {"doc_id": docs[text], "start": start + begin[text], "number": number, "anchor": anchor, "content": content, "second": second}
        return pa.record_batch({name: pa.array(column) for name, column in columns.items()})

    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for at in range(0, len(text or b"") - length + 1, PART - length):
                part = text[at : at + PART - 1]
                if size + len(part) >= PART:
                    yield run(held)
                    held, size = [], 0
                held.append((doc, at, part))
                size += len(part)
    if held:
        yield run(held)


_PIECE = "anchor long, low int, high int, doc_id long, start long, piece binary"


def _pieces(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    """The text of each run, for each pair of blocks that it is compared in."""

    def packed(rows):
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.record_batch(columns, [f.split(" ")[0] for f in _PIECE.split(", ")])

    rows, size = [], 0
    for batch in batches:
        for doc, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
            for run in runs:
                start = run["start"]
                piece = text[start : start + run["number"] + length - 1]
                blocks = -(-run["pieces"] // block)
                own = (doc + start) % blocks
                rows += [(run["anchor"], min(own, other), max(own, other), doc, start, piece) for other in range(blocks)]
                size += blocks * len(piece)
                if size > PART:
                    yield packed(rows)
                    rows, size = [], 0
    if rows:
        yield packed(rows)


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated text, from different pieces in order of their anchors."""

    def spans(held):
        docs, starts, pieces = zip(*held, strict=True)
        out = []
        for doc, start, flags in zip(docs, starts, repeated_starts(pieces, length), strict=True):
            edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2).tolist()
            out += [(doc, start + a, start + b + length - 1) for a, b in edges]
        return pa.record_batch([pa.array([m[k] for m in out], pa.int64()) for k in range(3)], ["doc_id", "start", "end"])

    held, size, current = [], 0, None
    for batch in batches:
        for anchor, low, high, *rest in zip(*(batch[c].to_pylist() for c in ("anchor", "low", "high", "doc_id", "start", "piece")), strict=True):
            # blocks of one anchor hold the same pieces, which would repeat each other
            if held and (anchor, low, high) != current and (size > SORTED or anchor == current[0]):
                yield spans(held)
                held, size = [], 0
            current = anchor, low, high
            held.append(rest)
            size += len(rest[-1])
    if held:
        yield spans(held)


def repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of bytes of each text that lie in a string of ``length`` bytes found more than once.

    Returns ``doc_id, start, end``; spans of a text may overlap. The second
    occurrence may be in the same text and overlap the first. Texts are UTF-8
    bytes and matches never cross them; null and short texts have no spans.
    Ids must be unique integers.
    """
    block = BLOCK
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    fields = "doc_id long, start long, number long, anchor long, content long, second long"
    runs = stage_table(texts.mapInArrow(lambda b: _runs(b, length), fields), "anchors")
    # a table of its own, so that the join can split the runs of a very frequent anchor
    again = stage_table(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    runs = stage_table(runs.join(again, "anchor"), "shared-anchors")
    # each different piece, with one place that has it
    piece = ["anchor", "content", "second"]
    pieces = runs.groupBy(*piece).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"), F.min("number").alias("number")
    )
    pieces = stage_table(pieces, "pieces")
    copied = runs.join(pieces.where("n > 1").select(*piece), piece)
    copied = copied.select("doc_id", "start", (F.col("start") + F.col("number") + length - 1).alias("end"))

    several = pieces.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")
    found = pieces.join(several, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "number", "pieces")).alias("runs"))
    compared = texts.join(found, "doc_id").mapInArrow(lambda b: _pieces(b, length, block), _PIECE)
    order = ["anchor", "low", "high"]
    dealt = compared.repartition(*order).sortWithinPartitions(*order)
    return copied.union(dealt.mapInArrow(lambda b: _repeats(b, length), "doc_id long, start long, end long"))


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without :func:`repeated_passages`.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row; ``kept``
    is the UTF-8 text that remains, as bytes since a cut may split a character.
    Rows that share an id, or have none, are separate texts.
    """
    if not ids_differ(docs, id_col):
        return in_row_ids(docs, lambda rows: remove_repeated_passages(rows, length, ROW_ID, text_col), ["doc_id"], id_col, text_col)
    spans = stage_table(repeated_passages(docs, length, id_col, text_col), "repeats")
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                kept, at, number, text = [], 0, 0, text or b""
                for span in found or ():
                    if span["start"] > at or not number:
                        kept.append(text[at : span["start"]])
                        number += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                rows.append((doc, len(text), len(text) - len(kept), number, kept))
            kinds = [pa.binary() if f.endswith("binary") else pa.int64() for f in _KEPT.split(", ")]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split(" ")[0] for f in _KEPT.split(", ")])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, _KEPT)
