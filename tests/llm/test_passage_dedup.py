import random
from collections import Counter

import numpy as np
import pytest

from cohortrisk.llm import passage_dedup
from cohortrisk.llm.passage_dedup import remove_repeated_passages, suffix_order

SCHEMA = "doc_id long, text string, start int, spans string"


def brute(rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc] = (len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept)
    return out


def invented_rows(seed):
    r = random.Random(seed)
    prose = lambda n: "".join(r.choice("abcde é") for _ in range(n))
    shared = [prose(r.randint(30, 300)) for _ in range(6)]
    rows = [None, "", "a", "z" * 90, "xy" * 70, prose(700)]
    for _ in range(60):
        text = "".join(r.choice([prose(r.randint(0, 200)), r.choice(shared), r.choice(shared)[r.randint(0, 20) :]]) for _ in range(r.randint(1, 6)))
        rows += [text] * r.choice([1, 1, 1, 3])
    return [(i * 37 % 1009, t, None, "x") for i, t in enumerate(rows)]


def test_suffixes_are_in_order():
    r = random.Random(0)
    for n in (1, 2, 7, 60, 400):
        text = bytes(r.choice(b"\x00ab\xff") for _ in range(n)) + b"aaa"
        for wanted in (np.ones(len(text), bool), np.array([r.random() < 0.3 for _ in text])):
            order = suffix_order(text, wanted, len(text)).tolist()
            assert order == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])


@pytest.mark.parametrize(("seed", "block"), [(0, 20_000), (1, 3)])
def test_what_stays_equals_a_plain_search(spark, monkeypatch, seed, block):
    monkeypatch.setattr(passage_dedup, "BLOCK", block)
    rows = invented_rows(seed)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), length=50).collect()
    assert len(found) == len(rows)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == brute(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
