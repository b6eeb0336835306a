"""Words of many texts as arrays of 64-bit hashes.

A word is a run of bytes without ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``); A-Z count as a-z. Texts are UTF-8 bytes. The hashes of a whole batch
are computed with array arithmetic: a word's hash is the polynomial sum of its
bytes' random values, taken as a difference of running sums.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes hashed at a time, which bounds the memory of the running sums.
SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's begin.

    The second array has one entry more than ``texts``: the words of text ``i``
    are ``hashes[bounds[i]:bounds[i + 1]]``. Empty texts have none.
    """
    hashes, _, bounds = hash_words_and_endings(texts)
    return hashes, bounds


def hash_words_and_endings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`hash_words`, with an 8-bit hash of each word's last two bytes between."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    hashes, endings, starts, at = [], [], [], 0
    while at < len(data):
        end = _cut(data, at)
        part = data[at:end]
        gap = SPACE[part]
        edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        first, last = edge[::2], edge[1::2]
        size = len(part)
        power, inverse = powers(max(SEGMENT, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[part] * power[:size], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        two = _byte_values()[part[last - 1]] * np.uint64(3) + _byte_values()[part[np.maximum(last - 2, first)]]
        endings.append((mix(two) >> np.uint64(56)).astype(np.uint8))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.concatenate(endings), np.searchsorted(np.concatenate(starts), text_starts)


def _cut(data: np.ndarray, at: int) -> int:
    """End of the segment that begins at ``at``: just after white space."""
    if at + SEGMENT >= len(data):
        return len(data)
    for low in range(at + SEGMENT, at, -4096):
        found = np.flatnonzero(SPACE[data[max(at, low - 4096) : low]])
        if len(found):
            return max(at, low - 4096) + int(found[-1]) + 1
    for low in range(at + SEGMENT, len(data), 4096):
        found = np.flatnonzero(SPACE[data[low : low + 4096]])
        if len(found):
            return low + int(found[0]) + 1
    return len(data)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``width`` words.

    A text with fewer words has one run, the whole text; one without words has
    none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets
