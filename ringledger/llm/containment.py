"""MinHash containment index for finding short items in long texts (based on LSH Ensemble; Zhu et al., 2016).

The Jaccard similarity of a short item and a long text is tiny even if the text contains the whole
item. Items are therefore partitioned by shingle count, and for each partition the text is split into
windows of roughly that size.

Suppose a text contains ``s`` of an item's ``q`` shingles, at any position and in any order, and a
window has ``w`` shingles. Each shared shingle has the minimum hash in both the item and its own
window with probability at least ``1 / (q + w - 1)``, and these events are mutually exclusive. A single
hash function therefore collides with probability at least ``s / (q + w - 1)``, regardless of text
length. Each partition uses enough hash functions for its worst-case item, and every candidate pair is
then verified by exact shingle comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm.hashing import GOLDEN_RATIO_64, hash_words, mix64
from ringledger.llm.tasks import expand_ranges, to_utf8_buffer

_SPACE = ord(" ")
_WORD_BYTE_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_MIN_WINDOW_SIZE = 8
_FILTER_MASK = (1 << 23) - 1


@dataclass(frozen=True)
class ContainmentRule:
    """Match settings: a text contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles.

    A shingle is ``shingle_words`` consecutive lowercased alphanumeric words. ``miss_rate`` is the
    upper bound on the false negative probability for a matching pair.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle needs a word, and the threshold and miss rate must be shares above 0"
            )


class _ShingledTexts:
    """Texts tokenised into words, with a 32-bit hash of the shingle starting at each word."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        data, self._offsets = to_utf8_buffer(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
            )
        )
        self._data = _WORD_BYTE_TABLE[data]
        self._width = shingle_words
        words = hash_words(self._data, self._offsets, self._data != _SPACE)
        num_shingles = max(len(words.hashes) - shingle_words + 1, 0)
        rolling_hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + words.hashes[offset : offset + num_shingles]
            )
        self.hashes = (mix64(rolling_hashes) >> 32).astype(np.uint32)
        self.starts = words.offsets[:-1]
        self.counts = np.maximum(np.diff(words.offsets) - shingle_words + 1, 0)

    def shingles(self, text_id: int) -> Iterator[tuple[bytes, ...]]:
        words = (
            self._data[self._offsets[text_id] : self._offsets[text_id + 1]]
            .tobytes()
            .split()
        )
        return zip(*(islice(words, offset, None) for offset in range(self._width)))


class _SignaturePartition:
    """MinHash signatures of similarly sized items, stored as sorted (hash function, minimum hash) bucket keys."""

    def __init__(
        self, window_size: int, item_ids: np.ndarray, signatures: np.ndarray
    ) -> None:
        self.window = window_size
        self.functions = len(signatures)
        bucket_keys = (np.arange(self.functions)[:, None] << 32 | signatures).ravel()
        order = np.argsort(bucket_keys)
        self._buckets, self._items = (
            bucket_keys[order],
            np.tile(item_ids, self.functions)[order],
        )

    def collisions(
        self, function_ids: np.ndarray, min_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the given buckets and return the query index and item ID of every collision."""
        query_keys = function_ids << 32 | min_hashes
        query_indices, entry_indices = expand_ranges(
            *(
                np.searchsorted(self._buckets, query_keys, side=side)
                for side in ("left", "right")
            )
        )
        return query_indices, self._items[entry_indices]


class ContainmentIndex:
    """Containment index over ``items``. Items shorter than one shingle are too short to be meaningful and never match."""

    def __init__(self, items: pa.Array, rule: ContainmentRule) -> None:
        self._rule = rule
        self._items = shingled_items = _ShingledTexts(items, rule.shingle_words)
        item_sizes = np.array(
            [
                len(set(shingled_items.shingles(item_id)))
                for item_id in range(len(items))
            ],
            np.int64,
        )
        window_sizes = np.array(
            [
                max(_MIN_WINDOW_SIZE, 1 << (size - 1).bit_length())
                for size in item_sizes.tolist()
            ]
        )
        window_sizes[item_sizes == 0] = 0
        items_by_window = {
            window_size: np.flatnonzero(window_sizes == window_size)
            for window_size in np.unique(window_sizes).tolist()
            if window_size
        }
        num_functions = {
            window_size: self._functions_needed(item_sizes[item_ids].min(), window_size)
            for window_size, item_ids in items_by_window.items()
        }
        rng = np.random.default_rng(rule.seed)
        self._factors = (
            rng.integers(
                1 << 32, size=max(num_functions.values(), default=0), dtype=np.uint32
            )
            | 1
        )

        self._partitions = []
        self._may_collide = np.zeros(_FILTER_MASK + 1, bool)
        for window_size, item_ids in items_by_window.items():
            hashes = shingled_items.hashes[
                expand_ranges(
                    shingled_items.starts[item_ids],
                    shingled_items.starts[item_ids] + shingled_items.counts[item_ids],
                )[1]
            ]
            item_starts = (
                np.cumsum(shingled_items.counts[item_ids])
                - shingled_items.counts[item_ids]
            )
            factors = self._factors[: num_functions[window_size]]
            signatures = np.array(
                [
                    np.minimum.reduceat(hashes * factor, item_starts)
                    for factor in factors
                ]
            )
            self._may_collide[signatures & _FILTER_MASK] = True
            self._partitions.append(
                _SignaturePartition(window_size, item_ids, signatures)
            )

    def _functions_needed(self, item_size: int, window_size: int) -> int:
        collision_probability = (
            self._rule.threshold * item_size / (item_size + window_size - 1)
        )
        return math.ceil(
            math.log(self._rule.miss_rate) / math.log(1 - collision_probability)
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield the text index, item index and exact containment score for each item found in a text."""
        shingled_texts = _ShingledTexts(texts, self._rule.shingle_words)
        for text_id, pairs in groupby(
            sorted(self._candidates(shingled_texts)), itemgetter(0)
        ):
            shingles_by_item = {
                item_id: set(self._items.shingles(item_id)) for _, item_id in pairs
            }
            matched_shingles = (
                set()
                .union(*shingles_by_item.values())
                .intersection(shingled_texts.shingles(text_id))
            )
            for item_id, shingles in shingles_by_item.items():
                containment = len(shingles & matched_shingles) / len(shingles)
                if containment >= self._rule.threshold:
                    yield text_id, item_id, containment

    def _candidates(self, texts: _ShingledTexts) -> set[tuple[int, int]]:
        if not self._partitions or not texts.counts.any():
            return set()
        # One column per window of the smallest size; each text's last window is padded with its last shingle.
        min_window_size = self._partitions[0].window
        text_ids, offsets = expand_ranges(
            np.zeros_like(texts.counts), -(-texts.counts // min_window_size)
        )
        offsets *= min_window_size
        shingle_indices = np.minimum(
            offsets + np.arange(min_window_size)[:, None], texts.counts[text_ids] - 1
        )
        window_hashes = texts.hashes[texts.starts[text_ids] + shingle_indices]
        signatures = np.array(
            [(window_hashes * factor).min(axis=0) for factor in self._factors]
        )

        candidate_pairs = set()
        for partition in self._partitions:
            window_starts = np.flatnonzero(offsets % partition.window == 0)
            if len(window_starts) < len(offsets):
                text_ids = text_ids[window_starts]
                offsets = offsets[window_starts]
                signatures = np.minimum.reduceat(signatures, window_starts, axis=1)
            function_ids, window_ids = np.nonzero(
                self._may_collide[signatures[: partition.functions] & _FILTER_MASK]
            )
            query_indices, item_ids = partition.collisions(
                function_ids, signatures[function_ids, window_ids]
            )
            candidate_pairs.update(
                zip(text_ids[window_ids[query_indices]].tolist(), item_ids.tolist())
            )
        return candidate_pairs
