"""Token ids of whole texts from a word-level BPE vocabulary.

The vocabulary's tokenizer drops white space and never joins what white space
separates, so a text's ids are those of its words in a row. Each process keeps
the ids of the words it has met. Words that are new in a group of texts are
encoded together and told apart by the vocabulary's word-end mark.
"""

from __future__ import annotations

import os
import string
import unicodedata
from functools import cache
from itertools import islice

import numpy as np

#: Words whose ids a process keeps before it begins anew.
KEPT_WORDS = 1_000_000
_GROUP = 256
#: Marks beside a word that the vocabulary's pattern splits off; an apostrophe can belong to it.
_MARKS = string.punctuation.replace("'", "")
#: Python splits at these, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _lower(words: str) -> str:
    """Words as the vocabulary sees them."""
    return unicodedata.normalize("NFC", words).lower()


def all_letters(words: set[str]) -> set[str]:
    """Those that the vocabulary's pattern keeps whole.

    It sees words in lower case, where a letter can become a letter with a mark.
    """
    letters = {w for w in words if w.isalpha()}
    wide = [w for w in letters if not w.isascii()]
    if wide and not _lower("".join(wide)).isalpha():
        letters.difference_update([w for w in wide if not _lower(w).isalpha()])
    return letters


class WordIds:
    """Encodes texts as little-endian 32-bit ids, adding no control tokens.

    Where a text spells out one of the vocabulary's control tokens, it becomes that
    token, unless ``control_tokens`` is false and it stays ordinary text.
    """

    def __init__(self, path: str, control_tokens: bool = True):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control_tokens
        # words of letters need none of the vocabulary's pattern, which is the slow part, and ASCII letters stay as they are
        spaces = pre_tokenizers.WhitespaceSplit()
        self.ascii, self.letters = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.ascii.pre_tokenizer = spaces
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([spaces, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        words = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values()) + 1, bool)
        self.ends[[i for word, i in words.items() if word.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, new: set[str]) -> None:
        known = self.known
        stems = {w: w.strip(_MARKS) for w in new}
        letters = all_letters(set(stems.values()))
        fresh = letters.difference(known)
        ascii_words = [w for w in fresh if w.isascii()]
        self._learn_letters(self.ascii, ascii_words, " ".join(ascii_words).lower())
        others = [w for w in fresh if not w.isascii()]
        self._learn_letters(self.letters, others, " ".join(others))
        for word, stem in stems.items():
            if stem not in letters or (stem is not word and any(c in word for c in self.controls)):
                known[word] = self._ids(word).tobytes()
            elif stem is not word and stem != word:
                before, _, after = word.partition(stem)
                known[word] = self._marks(before) + known[stem] + self._marks(after)

    def _learn_letters(self, tokenizer, words: list[str], text: str) -> None:
        """Encode words together, without offsets, and tell them apart by their ends."""
        if words:
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            parts = map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))
            self.known.update(zip(words, parts, strict=True))

    def _marks(self, run: str) -> bytes:
        """Ids of marks in a row, which the vocabulary keeps together."""
        if run and run not in self.known:
            self.known[run] = self._ids(run).tobytes()
        return self.known[run] if run else b""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; null counts as empty."""
        out, rest = [], iter(texts)
        while group := list(islice(rest, _GROUP)):
            split = [[] if not t or any(c in t for c in _SEPARATORS) else t.split() for t in group]
            if len(self.known) > KEPT_WORDS:
                self.known.clear()
            if new := set().union(*split).difference(self.known):
                self._learn(new)
            for text, words in zip(group, split, strict=True):
                out.append(b"".join(map(self.known.__getitem__, words)) if words or not text else self._ids(text).tobytes())
        return out


@cache
def word_ids(path: str, control_tokens: bool = True) -> WordIds:
    """The process's encoder for a vocabulary file."""
    return WordIds(path, control_tokens)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
