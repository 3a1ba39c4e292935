"""Sets of word shingles, as hash codes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that part words: space, tab, line feed, vertical tab, form feed and carriage return.
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(text: bytes) -> np.ndarray:
    """A code for each word of a UTF-8 text; A to Z count as lower case."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], ~_GAP[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Polynomial in the position within the word, so that equal words get equal codes wherever they stand.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if not starts[0] else (
        np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]]))))
    value = mixed((data.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(value, dtype=np.uint64)])
    return mixed(total[ends] - total[starts])


def shingle_codes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct codes of a text's shingles: one for all words if they are fewer, none without words."""
    codes = word_codes(text)
    if not len(codes):
        return codes
    size = min(words, len(codes))
    joined = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        joined = mixed(joined * _ODD + codes[k:k + len(joined)])
    return np.unique(joined)


def similar(one: np.ndarray, other: np.ndarray, least_percent: int) -> bool:
    """Whether 100 times the shared shingles reaches ``least_percent`` times all shingles of both sets."""
    low, high = sorted((len(one), len(other)))
    if not low or 100 * low < least_percent * high:
        return False
    both = np.intersect1d(one, other, assume_unique=True).size
    return 100 * both >= least_percent * (low + high - both)
