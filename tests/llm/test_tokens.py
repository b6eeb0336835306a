import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortrisk.llm.tokens import vocabulary, word_ids

ODD = ["", None, "a b", "Σας ΟΔΟΣ x", "é ́a", "x\x1cy z\x85q\xa0r", "'s  it's don't.", "<|endoftext|> a", "\x00 b", "Ab, ab. ab ., ...", "1234 a1b2", "\x1f", "가 각"]


PLAIN = Tokenizer.from_file(vocabulary())
TEXT_ONLY = Tokenizer.from_file(vocabulary())
TEXT_ONLY.encode_special_tokens = True


def check(texts):
    for plain, control_tokens in ((PLAIN, True), (TEXT_ONLY, False)):
        for text, ids in zip(texts, word_ids(vocabulary(), control_tokens).encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_ids_are_those_of_the_whole_text():
    check(ODD * 30)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB ,.'sé́Σ1\n\x1c <ß"), max_size=30), max_size=4))
def test_ids_of_invented_texts(texts):
    check(texts)


def test_letters_that_become_letters_with_marks():
    words = ["\u0130stanbul", "\u0130stanbul.", "\u09b9\u09df", "\u0958\u0932\u092e", "\u0958\u0932\u092e,", "\u00c9t\u00e9", "(\u039f\u0394\u039f\u03a3)"]
    check([*words, " ".join(words)])


def test_control_tokens_in_a_text():
    texts = ["a <|endoftext|> b", "a<|endoftext|>b", "<|startoftext|>.", "(<|endoftext|>)", "<|ENDOFTEXT|>"]
    check(texts)
    assert np.frombuffer(word_ids(vocabulary()).encode(texts)[0], "<u4").tolist() == [320, 49407, 321]


def test_ids_of_every_document(sf0001):
    check(pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist())
