"""Word hashing, shingling and sliding-window utilities for a single UTF-8 text.

Words are delimited by ASCII whitespace (space and control characters 9 to 13), matching ``bytes.split``.
Lowercasing uses ``bytes.lower``, which only affects A to Z.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_word_endings(text: bytes, num_buckets: int) -> np.ndarray:
    """Hash the last two bytes of each word into one of ``num_buckets`` buckets."""
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (padded == 32) | ((padded >= 9) & (padded <= 13))
    word_ends = np.flatnonzero(~is_whitespace[:-1] & is_whitespace[1:])
    endings = (
        np.where(is_whitespace[word_ends - 1], 0, padded[word_ends - 1]).astype(
            np.uint64
        )
        << 8
        | padded[word_ends]
    )
    return (endings * _GOLDEN_RATIO >> 40) % num_buckets


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = left * _GOLDEN_RATIO
    return (mixed ^ (mixed >> 29)) + right


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves being combined may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct, signed 64-bit hashes of all lowercased ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = word_hashes(text.lower().split())
    hashes = np.sort(
        rolling_reduce(words, min(width, len(words)), chain).view(np.int64)
    )
    return hashes[run_start_mask(hashes)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def ranges_to_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]
