"""A hashed maximum-entropy language model that grows with its corpus.

The probability of a word is that of its class in its context times that of the
word within its class. Classes are factored in turn: a softmax over groups of
classes, then one over the classes of the group. Both add up weights of hashed
context features: the word before, the class of the word before that, and both
together. There are about as many classes as the square root of the number of
distinct words.

The words of all texts are dealt out by the word before them. Each deal has a
weight table of its own, trained by gradient steps on all its examples that are
not held out, and then scores every one of its words. More text means more
deals, so the model gains weights with its corpus and none has to fit one machine.

Frequent words never travel to be counted: tasks count those by themselves.
Other words travel as hashes with the texts that hold them. What texts gain
from all deals comes back as packed sums, by range of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.ngram_join import from_planes, parts_of, planes
from cohortrisk.llm.row_ids import ROW_ID, with_row_ids
from cohortrisk.llm.words import hash_words_and_endings, mix
from cohortrisk.sources.sinks import stage_table

#: Words that a task counts or learns from at a time, about.
SLICE = 2_000_000
#: Texts whose sums one task adds up at a time, about.
TEXTS = 16_384
#: Rows of a deal's weight table, as a power of two up to 16, and examples of a gradient step.
ROW_BITS, BATCH = 16, 2048
#: The word that ends each text, and that stands before its first.
END = int(mix(np.array([1], np.uint64))[0]) >> 16 << 8

_SUMS = ("tokens", "known", "log_counts", "terms")
_SUM_FIELDS = ", ".join(f"{c} binary" for c in _SUMS)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """48 bits of each word's hash with 8 of its ending's, and where each text begins; each ends with one more word."""
    hashes, endings, bounds = hash_words_and_endings(texts)
    words = ((hashes >> np.uint64(16) << np.uint64(8)) | endings).astype(np.int64)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _place(words: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word would be among the frequent ones, and whether it is."""
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return place, frequent[place] == words


def _dealt(ids: np.ndarray, parts: int, sums: dict[str, np.ndarray]) -> Iterator[dict]:
    """Sums of texts, packed by part."""
    part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            yield {"part": int(part[own[0]]), "docs": planes(ids[own]), **{c: np.asarray(v, float)[own].tobytes() for c, v in sums.items()}}


def _rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.record_batch([pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


_ENTRIES = "slice int, words binary, docs binary, numbers binary"
_COUNTS = f"part int, docs binary, {_SUM_FIELDS}, word long, count long, words long"


def _entries(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent words, and each other word of each text with its number there, negative for texts held out."""
    counts = np.zeros(len(frequent), np.int64)
    edges = [(k << 56) // slices for k in range(1, slices)]
    for batch in batches:
        held_out = dict(zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), strict=True))
        for ids, texts in parts_of(batch):
            words, bounds = tokens(texts)
            text = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
            learned = ~np.array([held_out[i] for i in ids])
            place, found = _place(words, frequent)
            counts += np.bincount(place[found & learned[text]], minlength=len(counts))
            words, text = words[~found], text[~found]
            if not len(words):
                continue
            order = np.argsort(words, kind="stable")
            words, text = words[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])]))
            number = np.diff(new, append=len(words)) * np.where(learned, 1, -1)[text[new]]
            words, docs = words[new], np.array(ids)[text[new]]
            split = zip(*(np.split(x, np.searchsorted(words, edges)) for x in (words, docs, number)), strict=True)
            yield _rows([{"slice": k, "words": planes(w), "docs": planes(d), "numbers": planes(n)} for k, (w, d, n) in enumerate(split) if len(w)], _ENTRIES)
    blocks = range(0, len(counts), SLICE)
    yield _rows([{"slice": -1 - k, "numbers": planes(counts[at : at + SLICE])} for k, at in enumerate(blocks)], _ENTRIES)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows in order of their slice, one slice after another."""
    current, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != current and held:
                yield current, held
                held = []
            current = row["slice"]
            if current < 0 and held and "words" in row:  # only the sums of frequent words matter
                held[0]["numbers"] = planes(from_planes(held[0]["numbers"]) + from_planes(row["numbers"]))
            else:
                held.append(row)
    if held:
        yield current, held


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """What the other words add to each text; counts by frequent word, and below zero by ending."""
    endings = np.zeros((256, 2), np.int64)
    for place, held in _groups(batches):
        if place < 0:
            first = (-1 - place) * SLICE
            yield _rows([{"word": first + k, "count": n, "words": int(n > 0)} for k, n in enumerate(from_planes(held[0]["numbers"]).tolist())], _COUNTS)
            continue
        words, docs, numbers = (np.concatenate([from_planes(r[c]) for r in held]) for c in ("words", "docs", "numbers"))
        distinct, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, np.maximum(numbers, 0)).astype(np.int64)
        ids, text = np.unique(docs, return_inverse=True)
        times, own = np.abs(numbers), counts[place]
        sums = {"known": np.bincount(text, times * (own > 0)), "log_counts": np.bincount(text, times * np.log10(own + 1))}
        yield _rows(list(_dealt(ids, parts, sums)), _COUNTS)
        for k, values in enumerate((counts, counts > 0)):
            endings[:, k] += np.bincount(distinct & 255, values, 256).astype(np.int64)
    yield _rows([{"word": -1 - k, "count": c, "words": w} for k, (c, w) in enumerate(endings.tolist())], _COUNTS)


@dataclass
class Classes:
    """Classes of words, in groups of ``width``."""

    width: int
    frequent: np.ndarray  # sorted frequent words
    counts: np.ndarray  # their numbers in training
    of_frequent: np.ndarray  # their classes
    of_ending: np.ndarray  # class of other words, by ending
    sizes: np.ndarray  # counts of each class, with one added for each word and for unknown ones

    @classmethod
    def of(cls, frequent: np.ndarray, counts: np.ndarray, endings: np.ndarray) -> tuple[Classes, int, int]:
        """The classes, the number of training tokens and that of distinct ones."""
        total, vocabulary = int(counts.sum() + endings[:, 0].sum()), int((counts > 0).sum() + endings[:, 1].sum())
        width = min(256, max(2, round(vocabulary**0.25)))
        shared = min(256, width * width // 2)  # the most frequent words have the other classes for themselves
        order = np.argsort(-counts, kind="stable")
        own = order[: width * width - shared]
        of_frequent = np.full(len(frequent), -1)
        of_frequent[own] = np.arange(len(own))
        of_ending = np.full(256, len(own) + shared - 1)
        rest = endings.copy()
        others = of_frequent < 0
        np.add.at(rest, frequent[others] & 255, np.stack([counts[others], counts[others] > 0], 1))
        largest = np.argsort(-rest[:, 0], kind="stable")[: shared - 1]
        of_ending[largest] = len(own) + np.arange(len(largest))
        of_frequent[others] = of_ending[frequent[others] & 255]
        sizes = np.ones(width * width)
        sizes[: len(own)] = counts[own] + 1
        np.add.at(sizes, of_ending, rest.sum(1))
        return cls(width, frequent, counts, of_frequent, of_ending, sizes), total, vocabulary

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's class, place among the frequent words, and whether it is one of them."""
        place, found = _place(words, self.frequent)
        return np.where(found, self.of_frequent[place], self.of_ending[words & 255]), place, found


_EXAMPLES = f"slice int, first long, docs binary, numbers binary, examples binary, {_SUM_FIELDS}"


def _examples(batches: Iterator[pa.RecordBatch], classes: Classes, slices: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every word with its context, dealt by the word before; and, below slice zero, what texts gain without contexts.

    A frequent word's followers are spread over several slices by text, so that
    none holds much more than the others.
    """
    share = classes.counts / max(1, classes.counts.sum())
    spread = np.maximum(1, np.ceil(share * slices * 4)).astype(np.uint64)
    logs, log_sizes = np.log10(classes.counts + 1), np.log10(classes.sizes)
    for batch in batches:
        held_out = dict(zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), strict=True))
        for ids, texts in parts_of(batch):
            words, bounds = tokens(texts)
            own, place, found = classes(words)
            starts, docs = bounds[:-1], np.array(ids)
            sums = {
                "tokens": np.diff(bounds),
                "known": np.add.reduceat(found & (classes.counts[place] > 0), starts, dtype=np.int64),
                "log_counts": np.add.reduceat(np.where(found, logs[place], 0), starts),
                "terms": -np.add.reduceat(log_sizes[own], starts),
            }
            out = [{"slice": -1 - r.pop("part"), **r} for r in _dealt(docs, parts, sums)]

            text = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
            salts = np.where(found, spread[place], np.uint64(1))
            before, salts, second = np.roll(words, 1), np.roll(salts, 1), np.roll(own, 2)
            end = np.flatnonzero(classes.frequent == END)[0]
            before[starts], salts[starts] = END, spread[end]
            second[starts] = second[np.minimum(starts + 1, len(words) - 1)] = classes.of_frequent[end]
            salt = mix(docs.astype(np.uint64))[text] % salts
            before = before.astype(np.uint64)
            deal = (mix(before + salt * _MULTIPLIER) % np.uint64(slices)).astype(np.uint16 if slices < 1 << 16 else np.int64)
            order = np.argsort(deal, kind="stable")
            example = np.stack([(before * _MULTIPLIER) >> np.uint64(48), second.astype(np.uint64), own.astype(np.uint64)], 1).astype("<u2")
            for rows in np.split(order, np.flatnonzero(np.diff(deal[order])) + 1):
                new = np.flatnonzero(np.diff(text[rows], prepend=-1))
                met = text[rows[new]]
                number = np.diff(new, append=len(rows)) * np.where([held_out[ids[i]] for i in met.tolist()], -1, 1)
                out.append({"slice": int(deal[rows[0]]), "first": ids[0], "docs": planes(docs[met]), "numbers": planes(number), "examples": example[rows].T.tobytes()})
            yield _rows(out, _EXAMPLES)


class ContextModel:
    """Weights of one deal's contexts; an example is a word before, the class before that, and the class to predict."""

    def __init__(self, sizes: np.ndarray, width: int):
        sizes = sizes.reshape(width, width)
        self.width = np.uint64(width)
        # without context, a class is as likely as it is frequent
        self.group_odds = np.log(sizes.sum(1) / sizes.sum()).astype(np.float32)
        self.class_odds = np.log(sizes / sizes.sum(1, keepdims=True)).astype(np.float32)
        self.weights = np.zeros((1 << ROW_BITS, width), np.float32)
        self.pulls = np.ones(1 << ROW_BITS, np.float32)  # past gradients of each row

    def _levels(self, examples: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Weight rows, odds without context and outcome: of the group, then of the class within it."""
        before, second, own = examples.astype(np.uint64)
        group, place = own // self.width, (own % self.width).astype(np.int64)
        features = np.stack([before + np.uint64(1 << 40), second + np.uint64(2 << 40), before + (second << np.uint64(16)) + np.uint64(3 << 40)])
        shift = np.uint64(64 - ROW_BITS)
        for inside, odds, target in ((np.uint64(0), self.group_odds, group.astype(np.int64)), (group + np.uint64(1), self.class_odds[group], place)):
            key = features + (inside << np.uint64(44))
            key ^= key >> np.uint64(29)
            yield ((key * _MULTIPLIER) >> shift).astype(np.int64), odds, target

    def _chances(self, rows: np.ndarray, odds: np.ndarray) -> np.ndarray:
        odds = odds + self.weights[rows[0]]
        for other in rows[1:]:
            odds += self.weights[other]
        np.clip(odds, -40, 40, out=odds)
        np.exp(odds, out=odds)
        odds /= odds.sum(1, keepdims=True)
        return odds

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Log10 probability of each example's class."""
        out = np.zeros(examples.shape[1])
        for at in range(0, len(out), BATCH):
            for rows, odds, target in self._levels(examples[:, at : at + BATCH]):
                out[at : at + BATCH] += np.log10(self._chances(rows, odds)[np.arange(len(target)), target])
        return out

    def learn(self, examples: np.ndarray, rate: float = 0.3) -> None:
        """Gradient steps on the examples in order."""
        for at in range(0, examples.shape[1], BATCH):
            for rows, odds, target in self._levels(examples[:, at : at + BATCH]):
                error = self._chances(rows, odds)
                error[np.arange(len(target)), target] -= 1
                for met in rows:
                    order = np.argsort(met.astype(np.uint16), kind="stable")  # numpy sorts short integers by digits
                    new = np.flatnonzero(np.diff(met[order], prepend=-1))
                    slope = np.add.reduceat(error[order], new)
                    met = met[order[new]]
                    self.pulls[met] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
                    self.weights[met] -= slope * (rate / np.sqrt(self.pulls[met]))[:, None]


_GAINS = f"part int, docs binary, {_SUM_FIELDS}"


def _learn_and_score(batches: Iterator[pa.RecordBatch], sizes: np.ndarray, width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Train each slice's model and return what its words add to their texts; other sums pass."""

    def score(held: list[dict]) -> pa.RecordBatch:
        docs, numbers = (np.concatenate([from_planes(r[c]) for r in held]) for c in ("docs", "numbers"))
        examples = np.concatenate([np.frombuffer(r["examples"], "<u2").reshape(3, -1) for r in held], 1)
        model = ContextModel(sizes, width)
        model.learn(examples[:, np.repeat(numbers > 0, np.abs(numbers))])
        ids, text = np.unique(docs, return_inverse=True)
        terms = np.bincount(np.repeat(text, np.abs(numbers)), model.log_probabilities(examples))
        return _rows(list(_dealt(ids, parts, {"terms": terms})), _GAINS)

    current, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != current and held:
                yield score(held)
                held = []
            current = row["slice"]
            if current < 0:
                yield _rows([{**row, "part": -1 - current}], _GAINS)
            else:
                held.append(row)
    if held:
        yield score(held)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each text over all packed ones."""

    def added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        ids, place = np.unique(np.concatenate([d for d, _ in held]), return_inverse=True)
        values = np.concatenate([v for _, v in held], 1)
        return ids, np.stack([np.bincount(place, v, len(ids)) for v in values])

    def result(held: list) -> pa.RecordBatch:
        ids, values = added(held)
        return pa.record_batch([pa.array(ids), *map(pa.array, values)], ["id", *_SUMS])

    current, held, size = None, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != current and held:
                yield result(held)
                held, size = [], 0
            current, docs = row["part"], from_planes(row["docs"])
            held.append((docs, np.stack([np.zeros(len(docs)) if row[c] is None else np.frombuffer(row[c]) for c in _SUMS])))
            size += len(docs)
            if size > 32 * TEXTS:
                held = [added(held)]
                size = len(held[0][0])
    if held:
        yield result(held)


def held_out(id_col: str = "doc_id") -> Column:
    """The seventh of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def frequent_words(texts: DataFrame, size: int) -> np.ndarray:
    """The most frequent words of all texts not held out, sorted, with :data:`END`; more of them for a larger corpus."""
    most = 64 + int(size**0.5) // 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, part in parts_of(batch):
                new, times = np.unique(tokens(part)[0], return_counts=True)
                words, place = np.unique(np.concatenate([words, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, times])).astype(np.int64)
                if len(words) > SLICE // 8:  # the rest is added up after the shuffle
                    yield pa.record_batch({"word": words, "count": counts})
                    words, counts = words[:0], counts[:0]
        yield pa.record_batch({"word": words, "count": counts})

    learned = texts.where("not held_out").select("doc_id", "text")
    found = learned.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    top = found.orderBy(F.desc("count"), "word").limit(most).select("word").collect()
    return np.unique([END, *(r[0] for r in top)]).astype(np.int64)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text by a model of the texts not held out.

    Words are runs without ASCII white space, A-Z as a-z; each text ends with
    one more token, so null and empty texts have one. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``: tokens,
    those also found in training, all training tokens, and the log probability
    by single words with one added to each count and by the model. Rows that
    share an id, or have none, are separate texts; those without one are never
    held out. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = with_row_ids(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    texts = rows.select(F.col(ROW_ID).alias("doc_id"), F.col("text").cast("binary").alias("text"), held_out().alias("held_out"))
    size, number = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    parts, slices = number // TEXTS + 1, size // (6 * SLICE) + 1

    frequent = spark.sparkContext.broadcast(frequent_words(texts, size))  # grows as the square root of the corpus
    entries = texts.mapInArrow(lambda b: _entries(b, frequent.value, slices), _ENTRIES)
    counted = stage_table(entries.repartition("slice").sortWithinPartitions("slice").mapInArrow(lambda b: _count(b, parts), _COUNTS), "word-counts")
    counts, endings = np.zeros(len(frequent.value), np.int64), np.zeros((256, 2), np.int64)
    for word, count, words in counted.where("word is not null").groupBy("word").agg(F.sum("count"), F.sum("words")).collect():  # frequent words and endings
        if word < 0:
            endings[-1 - word] = count, words
        else:
            counts[word] = count
    classes, total, vocabulary = Classes.of(frequent.value, counts, endings)
    sent, width, sizes = spark.sparkContext.broadcast(classes), classes.width, classes.sizes

    examples = texts.mapInArrow(lambda b: _examples(b, sent.value, slices, parts), _EXAMPLES)
    dealt = examples.repartition("slice").sortWithinPartitions("slice", "first")
    gains = dealt.mapInArrow(lambda b: _learn_and_score(b, sizes, width, parts), _GAINS)
    packed = gains.union(counted.where("part is not null").select(gains.columns))
    sums = packed.repartition("part").sortWithinPartitions("part").mapInArrow(_add, "id long, " + ", ".join(f"{c} double" for c in _SUMS))
    unknown = float(np.log10(total + vocabulary + 1))
    return sums.join(rows.select(F.col(ROW_ID).alias("id"), F.col("doc_id").cast("long").alias("doc_id")), "id").select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("tokens") * F.lit(unknown)).alias("base_score"),
        (F.col("log_counts") + F.col("terms")).alias("score"),
    )
