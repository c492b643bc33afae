"""Vectorised word hashing for batches of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ringledger.llm.tasks import expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(NamedTuple):
    """Concatenated word ``hashes`` for a batch of texts, with ``offsets`` marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def hash_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> WordHashes:
    """Hash each run of same-class bytes within a text. ``byte_classes`` has one entry per byte, 0 for separators."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = byte_classes[bounds[:-1]] != 0
    starts = bounds[:-1][is_word]
    lengths = np.diff(bounds)[is_word]

    # Read words in 8-byte chunks, shifting out any bytes past the end of the word.
    chunk_counts = lengths + 7 >> 3
    word_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    unaligned_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = 8 * np.maximum(8 * chunk_idx + 8 - lengths[word_idx], 0)
    values = unaligned_view[starts[word_idx] + 8 * chunk_idx] << excess_bits.astype(
        np.uint64
    )
    hashes = np.add.reduceat(
        mix64(values + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        np.cumsum(chunk_counts) - chunk_counts,
    )
    return WordHashes(hashes, np.searchsorted(starts, offsets))
