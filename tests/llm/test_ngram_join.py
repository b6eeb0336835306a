import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortrisk.llm import ngram_join
from cohortrisk.llm.ngram_join import drop_similar_texts, from_planes, planes, similar_texts

SCHEMA = "doc_id long, text string, size int, gram string"


def brute(rows, width, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    root = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {d: (len(s), root[d]) for d, s in sets.items()}


def invented_rows(seed):
    r = random.Random(seed)
    passage = [f"p{i}" for i in range(30)]
    rows = [None, "", " \n", "one", "ONE", "one two", "two one", "a a a a a a a a", "a a a a a"]
    for base in range(12):
        words = [f"w{r.randrange(300)}" for _ in range(r.choice([6, 20, 60, 200]))]
        for _ in range(r.choice([1, 2, 12])):
            own = list(words)
            for _ in range(r.randrange(4)):
                own[r.randrange(len(own))] = f"x{r.randrange(10**6)}"
            rows.append(" ".join(own + passage * (r.random() < 0.3)))
    r.shuffle(rows)
    return [(i * 37 % 1009, t, None, "x") for i, t in enumerate(rows)]


@pytest.mark.parametrize(("seed", "width", "percent"), [(0, 4, 85), (1, 5, 80), (2, 2, 60)])
def test_groups_equal_those_of_all_pairs(spark, seed, width, percent):
    rows = invented_rows(seed)
    found = similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), width, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute(rows, width, percent)
    assert len(found) == len(rows)


@pytest.mark.parametrize("visitors", [1000, 0])
def test_copies_too_unlike_to_link_meet_in_blocks(spark, monkeypatch, visitors):
    """All texts of the family meet, or only those that share one of its rarer n-grams."""
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    monkeypatch.setattr(ngram_join, "VISITORS", visitors)
    r = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for doc in range(60):
        own = list(base)
        for place in r.sample(range(80), r.randrange(7)):
            own[place] = f"x{r.randrange(12)}"
        rows.append((doc, " ".join(own), None, None))
    expected = brute(rows, 4, 85)
    assert 5 < len({root for _, root in expected.values()}) < 60
    found = similar_texts(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == expected


def test_common_ngrams_bypass_their_slice():
    """Two texts of a batch stay with the slice of a common n-gram; each text still has it once."""
    text = b"all of these texts say the same"
    own = [b"%s and then %d of their own" % (text, i) for i in range(ngram_join.COMMON + 7)]
    batch = pa.record_batch([pa.array(range(len(own))), pa.array(own)], ["doc_id", "text"])
    seen, apart = Counter(), Counter()
    for rows in ngram_join._sets(iter([batch]), 4, 3):
        for place, texts, numbers, _ in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if place != -1:
                found = zip(from_planes(numbers).tolist(), from_planes(texts).tolist(), strict=True)
                (apart if place == -2 else seen).update(found)
    assert set((seen + apart).values()) == {1}
    in_slice = Counter(gram for gram, _ in seen)
    bypassing = Counter(gram for gram, _ in apart)
    assert set(bypassing.values()) == {len(own) - 2}
    assert all(in_slice[gram] == 2 for gram in bypassing)
    assert len(seen) + len(apart) == sum(len(t.split()) - 3 for t in own)


def test_ngrams_are_dealt_out_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(ngram_join, "_PART", 1000)
    texts = [b"text %d has a few words of its own" % i for i in range(200)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    docs = [from_planes(row["texts"]) for rows in ngram_join._sets(iter([batch]), 4, 3) for row in rows.to_pylist() if row["slice"] == -1]
    assert sorted(doc for part in docs for doc in part.tolist()) == list(range(200))
    assert max(len(part) for part in docs) < 40


def test_counting_takes_little_more_memory_than_the_slice():
    numbers = np.random.default_rng(3)
    lists = [np.unique(numbers.integers(0, 700_000, 100_000)) for _ in range(20)]
    rows = [ngram_join._slice([(4, planes(np.full(len(grams), doc)), planes(grams), b"")]) for doc, grams in enumerate(lists)]
    tracemalloc.start()
    sizes = [len(batch) for batch in ngram_join._count(iter(rows))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * 16 * sum(map(len, lists))  # an n-gram and its text take 16 bytes

    found = Counter()
    for batch in ngram_join._count(iter(rows)):
        found.update(zip(batch["gram"].to_pylist(), batch["texts"].to_pylist(), strict=True))
    often = Counter(np.concatenate(lists).tolist())
    assert found == {(gram, n): n for gram, n in often.items() if n > 1}
    assert sum(sizes) == sum(found.values())


def test_groups_with_common_ngrams_equal_those_of_all_pairs(spark):
    r = random.Random(9)
    shared = [f"w{i}" for i in range(25)]
    rows = []
    for doc in range(1300):
        own = list(shared) if doc % 3 else [f"v{doc}-{i}" for i in range(20)] + shared[:6]
        for place in r.sample(range(25), r.randrange(3)):
            own[place] = f"x{r.randrange(40)}"
        rows.append((doc, " ".join(own), None, None))
    found = similar_texts(spark.createDataFrame(rows, SCHEMA).coalesce(2), 4, 70).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == brute(rows, 4, 70)


def test_one_text_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, 1, None), (1, text + " end", 2, None), (2, None, 3, "k"), (5, "", 4, "k")]
    kept = drop_similar_texts(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in kept.collect()) == sorted([rows[1], rows[2], rows[3]])


def test_one_row_stays_of_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, 1, None), (1, text, 1, None), (1, "something else", 2, None), (None, text + " end", 3, None), (None, "on its own", 4, None)]
    kept = drop_similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(r["size"] for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []
