"""Hashes of every run of consecutive words, for many texts at once."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(hashes: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """The polynomial hash, modulo 2^64, of every ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= base
        out += hashes[j : j + n]
    return out ^ (out >> np.uint64(32))


def text_starts(offsets: np.ndarray, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``n`` rolling positions lie within one text, and each position's place in it.

    ``offsets`` holds the position of each text's first word, and the end.
    """
    lengths = np.diff(offsets)
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    left = np.repeat(lengths, lengths) - place
    return (left >= size)[:n], place[:n]
