"""Exact copies, packing, token files, mixing, site lines, toxicity and the pipeline on small tables."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortrisk.llm import line_dedup
from cohortrisk.llm.embedding_dedup import near_duplicate_embeddings
from cohortrisk.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, grow_directory
from cohortrisk.llm.line_dedup import drop_boilerplate_lines, host, html_text
from cohortrisk.llm.mixing import choose_exponent, mix_documents, mixing_plan
from cohortrisk.llm.ngram_join import similar_texts
from cohortrisk.llm.packing import pack_documents, plan_slots
from cohortrisk.llm.passage_dedup import remove_repeated_passages
from cohortrisk.llm.token_files import read_documents, token_spans, write_token_files
from cohortrisk.llm.tokens import vocabulary
from cohortrisk.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, length int, task string, total long"
ODD = [None, "", " \n", "a b", "ab", " a\tb", "é" * 9, "word " * 5000, "\x00", "a\x0bb", "a <|endoftext|> b"]


def table(spark, texts, sources=("s",)):
    rows = [(i * 37 % 1009, t, sources[i % len(sources)], None, "x", i) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def token_list(text, end):
    return [*Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_directory_splits_overfull_buckets():
    counts = np.array([0, 50, 1, 1, 9, 0, 0, 1])
    directory = grow_directory(counts, 10)
    held = np.bincount(np.repeat(directory, len(counts) // len(directory)), counts)
    assert sorted(held.tolist()) == [0, 2, 10, 50]
    assert len(grow_directory(counts, 100)) == 1


def test_exact_copies(spark):
    rows, df = table(spark, ODD * 3 + ["only one"])
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    expected = {doc: (min(g)[1], len(g), doc == min(g)[1]) for g in groups.values() for _, doc in g}
    found = exact_duplicates(df, bucket_texts=2).collect()
    assert len(found) == len(rows) and {r[0]: tuple(r[1:4]) for r in found} == expected
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {d for d, e in expected.items() if e[2]}


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "other", "x"), (None, "ab", "y"), (None, "alone", "y"), (None, "alone", "y"), (2, "other", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = Counter(tuple(r[:4]) for r in exact_duplicates(df).collect())
    assert found == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (1, 1, 2, True): 1, (2, 1, 2, False): 1, (None, None, 2, True): 2}
    assert Counter(tuple(r) for r in drop_exact_duplicates(df).collect()) == Counter([rows[0], rows[2], rows[4]])


def test_packing_loses_no_token(spark):
    rows, df = table(spark, ODD * 3 + ["some more words " * k for k in range(30)])
    found, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(df, vocabulary(), capacity=64).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text, *_ in rows:
        ids = token_list(text, 1)
        assert sorted(found[doc]) == [(k, at, len(ids[at : at + 64]), crc(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.05 * sum(n for own in places.values() for _, n in own) / 64 + 1


def test_planned_slots_are_gapless():
    for seed in range(60):
        r = random.Random(seed)
        counts = {n: r.randint(1, 200) for n in r.sample(range(1, 65), r.randint(1, 40))}
        ranks, places = defaultdict(list), defaultdict(list)
        for length, rank, slots, first, offset in plan_slots(counts, 64):
            ranks[length] += range(rank, rank + slots)
            for k in range(slots):
                places[first + k].append((offset, length))
        assert {n: sorted(v) for n, v in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for own in places.values():
            assert [at for at, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]]
            assert sum(n for _, n in own) <= 64


def test_token_files_return_all_ids(spark, tmp_path):
    rows, df = table(spark, ODD * 3)
    write_token_files(df, str(tmp_path / "ids"), vocabulary())
    at, expected = 0, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = token_list(text, 2)
        expected[doc] = (at, len(ids), crc(ids))
        at += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_spans(spark, str(tmp_path / "ids")).collect()} == expected
    two = read_documents(spark, str(tmp_path / "ids"), [rows[3][0], rows[7][0], -5]).collect()
    assert {r.doc_id: r.ids for r in two} == {r[0]: token_list(r[1], 2) for r in (rows[3], rows[7])}


def test_exponent_meets_its_limits():
    tokens, one = np.array([1000.0, 100.0, 10.0]), np.ones(3)
    assert choose_exponent(tokens, one, 1e9, None) == 0
    assert (1000 / 10) ** (1 - choose_exponent(tokens, one, 3.0, None)) == pytest.approx(3)
    weight = tokens ** choose_exponent(tokens, one, 1e9, 0.8)
    weight /= weight.sum()
    assert -(weight * np.log(weight)).sum() == pytest.approx(0.8)


def test_mix_spends_each_budget(spark):
    sources = ["big"] * 8 + ["small", None]
    rows, df = table(spark, ["w " * (i % 7 + 1) for i in range(600)] + [None, ""], sources)
    plan = mixing_plan(df, max_passes=2.5).collect()
    size, read = Counter(), Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").split())
    for r in plan:
        read[r.source] += r.n_tokens
    passes = {r.source: r.passes for r in plan}
    assert passes["big"] == 1 and max(passes.values()) == pytest.approx(2.5, rel=1e-3)
    assert all(abs(read[s] - passes[s] * size[s]) <= 8 for s in size)
    assert {r.doc_id for r in plan} == {r[0] for r in rows} and all(0 <= r.place <= 1 for r in plan)
    early = Counter(r.source for r in plan if r.place < 0.5)
    assert abs(early["small"] / sum(early.values()) - Counter(r.source for r in plan)["small"] / len(plan)) < 0.05
    mixed = mix_documents(df, max_passes=2.5)
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r.doc_id for r in plan)


def test_site_lines(spark):
    # made-up pages of two sites
    page = "<nav><a href='/'>Home</a></nav><p>Text <b>of</b> {0}</p><script>x('<p>')</script><footer>Site {1}</footer>"
    rows = [(i, f"https://{'ab'[i % 4 == 0]}.Example/{i}", page.format(i, "ab"[i % 4 == 0]), "x") for i in range(40)]
    rows += [(100, None, "<p>Home</p>", "x"), (101, "https://c.example", "Home", "x"), (102, "https://c.example", None, "x"), (103, "::", "Home", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, line string")
    found = {r.page_id: r for r in drop_boilerplate_lines(df.select("page_id", host("url").alias("host"), html_text("html").alias("text"), "line")).collect()}
    assert all((found[i].n_lines, found[i].n_dropped, found[i].text) == (3, 2, f"Text of {i}") for i in range(40))
    assert [found[i].text for i in (100, 101, 102, 103)] == ["Home", "Home", "", "Home"]


def test_lines_of_small_sites(spark):
    # made-up sites of one to four pages
    rows = [(10 * n + i, f"s{n}", f"Menu\nText {i}\nFooter") for n in range(1, 5) for i in range(n)]
    found = {r.page_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert found == {page: text if host == "s1" else text.split("\n")[1] for page, host, text in rows}


@pytest.mark.parametrize("host_pages", [line_dedup.HOST_PAGES, 7])
def test_lines_of_sites_match_plain_counts(spark, host_pages, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOST_PAGES", host_pages)
    r = random.Random(2)
    rows = []
    for page in range(300):  # made-up pages, half of them on one host
        lines = [r.choice([f" L{r.randint(0, 12)} ", f"only {page}", "", f"rare {r.randint(0, 90)}"]) for _ in range(r.randint(0, 9))]
        rows.append((page, r.choice(["big", f"h{page % 25}"]), "\n".join(lines)))
    on, pages = defaultdict(set), Counter(h for _, h, _ in rows)
    for page, name, text in rows:
        for line in text.split("\n"):
            on[name, line.strip()].add(page)
    expected = {}
    for page, name, text in rows:
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        left = [line for line in lines if not (len(on[name, line]) >= 2 and len(on[name, line]) > 0.2 * pages[name])]
        expected[page] = (name, len(lines), len(lines) - len(left), "\n".join(left))
    found = drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert len(found) == len(rows) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_missing_and_repeated_ids(spark):
    passage = " ".join(f"word{i}" for i in range(100))
    rows = [(None, passage), (7, passage), (7, "alone here"), (None, "other"), (9, passage + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    linked = similar_texts(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in linked) == {(7, 7): 2, (None, 7): 1, (9, 7): 1, (None, None): 1}
    cut = remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_removed > 0) for r in cut) == {(None, True): 1, (7, True): 1, (7, False): 1, (None, False): 1, (9, True): 1}
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (3, [0.0, 1.0], 1)], "vec_id long, embedding array<double>, label int")
    found = near_duplicate_embeddings(vectors).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == {(None, 1, 3, False): 1, (3, 1, 3, True): 1, (3, 0, 3, True): 1}


def test_toxicity_of_unseen_documents(spark):
    # made-up insults, also misspelt
    r, bad = random.Random(0), ["blockhead", "nitwit", "dunderhead"]
    rows, labels = [], []
    for i in range(900):
        words = ["".join(r.choice("aeioustrnl") for _ in range(r.randint(2, 8))) for _ in range(r.randint(5, 150))]
        if i % 3 == 0:
            word = r.choice(bad)
            words[r.randrange(len(words))] = word if i % 2 else word.replace("d", "dd")
        rows.append((i, " ".join(words), None, None, "x", i))
        labels.append((i, int(i % 3 == 0)))
    rows += [(1000, None, None, None, "x", 1), (1001, " ", None, None, "x", 1), (1002, "calm " * 300_000, None, None, "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = train_toxicity(df, spark.createDataFrame([*labels, (1000, None), (5000, 1)], "doc_id long, toxic int"))
    found = {r.doc_id: r.is_toxic for r in score_toxicity(df, model).collect()}
    unseen = [i for i in range(900) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([found[i] == (i % 3 == 0) for i in unseen]) > 0.95
    assert not found[1000] and not found[1001] and len(found) == len(rows)


def test_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(df).collect() == [] and mixing_plan(df).collect() == []
    assert pack_documents(df, vocabulary()).collect() == []
    write_token_files(df, str(tmp_path / "none"), vocabulary())
    assert train_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert score_toxicity(df, None).collect() == []


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_documents_through_every_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("toxicity", F.lit("own"))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    stages, texts = [docs], {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stages.append(corpus_pipeline.stage_table(stage(spark, stages[-1], sf0001), name.replace(" ", "-")))
    clean, single, different, mixed, packed = ({r.doc_id for r in s.collect()} for s in stages[1:])
    assert all(s.columns == docs.columns for s in stages[1:-1])
    assert {r.toxicity for r in stages[4].select("toxicity").distinct().collect()} == {"own"}

    caught = [labels.get(d) for d in texts.keys() - clean]
    assert caught.count(1) > 0.8 * sum(labels.get(d) == 1 for d in texts) and caught.count(0) < 0.02 * len(texts)
    plain = {d: re.sub(r"[\x20\x09-\x0D]", "", texts[d] or "") for d in clean}
    assert len(single) == len(set(plain.values())) and {plain[d] for d in single} == set(plain.values())
    sets = {d: shingle_set(texts[d]) for d in single}
    linked = defaultdict(set)
    for a in sets:
        for b in sets:
            if a < b and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) > 0:
                linked[a].add(b)
                linked[b].add(a)
    assert all(not linked[d] & different for d in different)
    assert all(linked[d] for d in single - different)
    assert mixed == different == packed
    lengths = {d: len(token_list(texts[d], 1)) for d in packed}
    copies = Counter(r.doc_id for r in stages[4].collect())
    totals = Counter()
    for r in stages[5].collect():
        totals[r.doc_id] += r.length
    assert totals == {d: n * lengths[d] for d, n in copies.items()}
