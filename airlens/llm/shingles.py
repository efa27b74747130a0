"""Hashed word shingles, computed on whole byte arrays instead of word by word."""

from __future__ import annotations

import functools

import numpy as np

WORDS_PER_SHINGLE = 5
_ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_ODD, -1, 1 << 64)
    made = []
    for base in (_ODD, inverse):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        made.append(np.cumprod(factors, dtype=np.uint64))
    return made[0], made[1]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a text whose words are parted by single spaces."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(text)]])


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from one running sum over the text."""
    power, inverse = _powers(1 << max(16, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_byte_values()[np.frombuffer(text, np.uint8)] * power[: len(text)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingles(text: str | None, words: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words, repeats included.

    Words are lower-case and parted by white space.  A shorter text is one
    shingle; a text without words has none.
    """
    plain = " ".join((text or "").lower().split()).encode("utf-8", "replace")
    if not plain:
        return np.zeros(0, np.uint64)
    starts, ends = word_spans(plain)
    words = min(words, len(starts))
    return np.sort(span_hashes(plain, starts[: len(starts) - words + 1], ends[words - 1:]))


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sorted multisets; two empty ones are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, counts_a = np.unique(a, return_counts=True)
    other, counts_b = np.unique(b, return_counts=True)
    _, at, bt = np.intersect1d(both, other, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts_a[at], counts_b[bt]).sum())
    return shared / (len(a) + len(b) - shared)
