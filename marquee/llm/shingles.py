"""Words and word windows of a text as 64-bit hashes, worked out on whole arrays."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, size):
        out *= MIX
        out ^= out >> np.uint64(29)
        out += hashes[i : i + count]
    out *= MIX
    return out ^ (out >> np.uint64(32))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of a text, A-Z taken as lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    # bytes.lower and bytes.split know exactly A-Z and the six ASCII white-space characters
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))
