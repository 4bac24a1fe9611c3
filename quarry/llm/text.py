"""Words and their hashes, shared by the operators that work on word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` words; empty for shorter sequences."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, np.uint64(size))
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * _STEP
        out ^= out >> np.uint64(29)
    return out * _MIX


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of a text.

    A text of fewer words is one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes = word_hashes(words(text))
    return np.unique(ngram_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes
