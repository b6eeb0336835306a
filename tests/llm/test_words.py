import re

from cohortrisk.llm import words

TEXTS = ["", " \t\n", "One", "one two\x0bTHREE", "é É a\x00b   x", "a b c d e a b c d", "w " * 40, "long" * 900_000 + " end"]


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_equal_words_have_equal_hashes_and_others_do_not():
    hashes, bounds = words.hash_words([t.encode() for t in TEXTS])
    plain = [plain_words(t) for t in TEXTS]
    assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(p) for p in plain]
    pairs = set(zip([w for p in plain for w in p], hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_words_do_not_depend_on_the_segments(monkeypatch):
    texts = [t.encode() for t in TEXTS[:-1]] * 3
    whole = words.hash_words(texts)
    monkeypatch.setattr(words, "SEGMENT", 16)
    parts = words.hash_words(texts)
    assert whole[0].tolist() == parts[0].tolist() and whole[1].tolist() == parts[1].tolist()


def test_shingle_sets():
    sets = words.shingles(*words.hash_words([t.encode() for t in TEXTS[:-1]]), 4)
    for text, found in zip(TEXTS, sets):
        w = plain_words(text)
        assert len(found) == len({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else ())


def test_no_texts():
    hashes, bounds = words.hash_words([])
    assert len(hashes) == 0 and bounds.tolist() == [0]
