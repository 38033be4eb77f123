"""DC3 suffix array construction, using the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from zonewise.llm.text import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic suffix order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length, dtype=np.int32)
    text = np.append(symbols, np.zeros(3, symbols.dtype))

    # Sort the triples at the sampled positions and replace them with their ranks. A sentinel triple,
    # appended where needed, stops the mod-1 suffixes from extending into the mod-2 suffixes.
    mod1_positions = np.arange(1, length + (length % 3 == 1), 3, dtype=np.int32)
    sample = np.append(mod1_positions, np.arange(2, length, 3, dtype=np.int32))
    triple_ranks, order = _dense_rank(_triple_keys(text, sample))
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(length + 3, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1)
    return _merge(text, ranks, sample[sample < length])


def _triple_keys(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Encode the three symbols at each start offset as an order-preserving integer sort key."""
    base = int(text.max()) + 1
    return _pack_pairs(
        _pack_pairs(text[starts], text[starts + 1], base), text[starts + 2], base
    )


def _pack_pairs(major: np.ndarray, minor: np.ndarray, base: int) -> np.ndarray:
    """Encode pairs as order-preserving integer sort keys. Every ``minor`` must be less than ``base``."""
    if (int(major.max()) + 1) * base >= 2**63:
        major = _dense_rank(major)[0]
    return major.astype(np.int64) * base + minor


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based dense rank of each key and the indices that sort the keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return ranks, order


def _merge(text: np.ndarray, ranks: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the mod-0 suffixes and merge them with the sorted sample.

    Advancing a mod-0 and a mod-1 suffix by one symbol puts both at sampled positions, where they can be
    compared by rank. Comparing with a mod-2 suffix requires advancing by two symbols.
    """
    length, base = len(text) - 3, len(ranks)
    mod0_positions = np.arange(0, length, 3, dtype=np.int32)
    mod0_positions = mod0_positions[
        np.argsort(_pack_pairs(text[mod0_positions], ranks[mod0_positions + 1], base))
    ]
    residues = sample % 3
    output_indices = np.arange(len(mod0_positions))
    for step in (1, 2):
        starts = np.append(mod0_positions, sample[residues == step])
        prefix_keys = (
            text[starts]
            if step == 1
            else _pack_pairs(text[starts], text[starts + 1], int(text.max()) + 1)
        )
        mod0_keys, sample_keys = np.split(
            _pack_pairs(prefix_keys, ranks[starts + step], base), [len(mod0_positions)]
        )
        output_indices += np.searchsorted(sample_keys, mod0_keys)
    merged = np.full(length, -1, np.int32)
    merged[output_indices] = mod0_positions
    merged[merged < 0] = sample
    return merged
