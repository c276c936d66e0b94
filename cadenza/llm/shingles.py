"""Hashed words and word shingles of whole texts, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of anything but ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * FACTOR + words[i:i + n]
    return mix(total)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct shingles of ``length`` words, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text.lower())
    return np.unique(windows(words, min(length, max(len(words), 1))))
