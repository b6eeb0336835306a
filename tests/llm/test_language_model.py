import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortrisk.llm import language_model
from cohortrisk.llm.language_model import ContextModel, score_texts

SCHEMA = "doc_id long, text string, tokens int, held_out string"


def plain_tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(0)
    languages = [[f"{i}{k}" for i in range(400)] for k in "ab"]
    texts = [None, "", " \n", "One one", "unheard\x00of"]
    for _ in range(700):
        words = r.choice(languages)
        texts.append(" ".join(words[int(400 * r.random() ** 3)] for _ in range(r.randint(1, 120))))
    return [(i * 37 % 10007, t, None, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("slice_size, gain", [(language_model.SLICE, 0.1), (700, 0)])
def test_counts_and_base_scores_equal_plain_ones(spark, rows, slice_size, gain, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE", slice_size)
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    out = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows}
    counts = Counter(t for r in rows if not out[r[0]] for t in plain_tokens(r[1]))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        own, row = plain_tokens(text), found[doc]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out[doc], len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row.score < 0
    unseen = [r for r in found.values() if r.held_out]
    assert np.sum([r.score for r in unseen]) > np.sum([r.base_score for r in unseen]) + gain * np.sum([r.n_tokens for r in unseen])


def test_frequent_words_come_from_every_text_not_held_out(spark):
    rows = [(i, f"often w{i}".encode(), i % 7 == 2) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text binary, held_out boolean")
    learned = language_model.tokens([text for _, text, out in rows if not out])[0]
    assert language_model.frequent_words(texts, 1 << 30).tolist() == sorted(set(learned.tolist()))
    often = language_model.tokens([b"often"])[0]
    assert np.isin(often, language_model.frequent_words(texts, 1)).all()


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_missing_and_repeated_ids_are_separate_texts(spark):
    rows = [(None, "one two", 0, ""), (5, "one", 0, ""), (5, "one", 0, ""), (None, "one two", 0, "")]
    found = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in found) == [(0, 3, 10), (0, 3, 10), (5, 2, 10), (5, 2, 10)]


@pytest.fixture(scope="module")
def trained():
    """A model of classes that follow from the word before, made up for the tests."""
    rng = np.random.default_rng(0)
    before = rng.integers(0, 50, 20_000)
    examples = np.stack([before, rng.integers(0, 16, 20_000), (before * 7 + rng.integers(0, 2, 20_000)) % 16]).astype("<u2")
    model = ContextModel(np.bincount(examples[2], minlength=16) + 1.0, 4)
    model.learn(examples)
    return model, examples


def test_classes_of_a_context_share_all_probability(trained):
    model, examples = trained
    for before, second, _ in examples[:, :20].T.tolist():
        every = np.array([[before] * 16, [second] * 16, range(16)], "<u2")
        assert (10 ** model.log_probabilities(every)).sum() == pytest.approx(1, abs=1e-5)
    assert model.log_probabilities(examples).mean() > math.log10(0.4)


def test_probabilities_equal_plain_ones(trained):
    """Each example once more with Python's own arithmetic on the trained weights."""
    model, examples = trained

    def row(feature, inside):
        key = feature + (inside << 44)
        key ^= key >> 29
        return model.weights[(key * 0x9E3779B97F4A7C15) % 2**64 >> (64 - language_model.ROW_BITS)].tolist()

    def chance(odds, features, inside, target):
        odds = [sum(x) for x in zip(odds.tolist(), *(row(f, inside) for f in features))]
        return math.exp(odds[target]) / sum(map(math.exp, odds))

    for k, (before, second, own) in enumerate(examples[:, :200].T.tolist()):
        features = before + (1 << 40), second + (2 << 40), before + (second << 16) + (3 << 40)
        group, place = divmod(own, 4)
        plain = chance(model.group_odds, features, 0, group) * chance(model.class_odds[group], features, group + 1, place)
        assert model.log_probabilities(examples[:, k : k + 1])[0] == pytest.approx(math.log10(plain), abs=1e-4)


def test_more_text_gives_more_weights_and_classes():
    words = np.arange(5000) << 8
    few, many = (language_model.Classes.of(words, np.arange(5000), np.full((256, 2), n))[0] for n in (10, 10_000))
    assert many.width > few.width
