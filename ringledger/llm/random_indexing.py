"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its adjacent words across the corpus. This takes a single pass of integer additions, so
it needs no iterative training and does not depend on how the corpus is partitioned.

Case is preserved and runs of punctuation count as words, since both are strong quality signals.
Words are hashed into a fixed number of rows, which bounds the model size for any vocabulary.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringledger.llm import tasks
from ringledger.llm.hashing import hash_words
from ringledger.llm.tasks import Batches

ROWS = 1 << 15
DIMENSIONS = 64

_CONTEXT_RADIUS = 2
_INDEX_SIGNS = (1, 1, -1, -1)
_NUM_BLOCKS = 512
_VALUES_PER_BLOCK = ROWS * DIMENSIONS // _NUM_BLOCKS
_WORDS_PER_STEP = 2048
_BLANK, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 0x7F or chr(byte).isalnum()
            else _BLANK if byte <= 0x20 else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Initial feature weights. With few labels, the many vector components would otherwise dominate the few summary features.
POOLED_FEATURE_WEIGHTS = np.repeat(
    [1.0, 4.0], [2 * DIMENSIONS, 2 * _CONTEXT_RADIUS + 2]
)


def _hash_words_to_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tasks.to_utf8_buffer(texts)
    words = hash_words(data, offsets, _BYTE_CLASSES[data])
    return (words.hashes % ROWS).astype(np.int64), words.offsets


def _generate_index_positions(seed: int) -> np.ndarray:
    """Generate the non-zero positions of each word's index vectors, as a left and as a right neighbour."""
    return np.random.default_rng(seed).integers(
        DIMENSIONS, size=(2, len(_INDEX_SIGNS), ROWS), dtype=np.uint8
    )


def _blocks_to_batches(sums: dict[int, np.ndarray]) -> Batches:
    if sums:
        yield pa.record_batch(
            {"stripe": list(sums), "sums": [block.tobytes() for block in sums.values()]}
        )


def _downcast_sums(sums: np.ndarray) -> np.ndarray:
    """Downcast to the smallest integer dtype that fits. Most words are rare, so most of a task's sums are small."""
    return sums.astype(np.min_scalar_type(-np.abs(sums).max() - 1).newbyteorder("<"))


def _decode_block(stripe: bytes) -> np.ndarray:
    return np.frombuffer(stripe, f"<i{len(stripe) // _VALUES_PER_BLOCK}").astype(
        np.int64
    )


def _sum_context_vectors(seed: int, batches: Batches) -> Batches:
    sums = np.zeros(ROWS * DIMENSIONS, "<i8")
    positions = _generate_index_positions(seed)
    for batch in tasks.split_batches(batches, "text"):
        word_ids, offsets = _hash_words_to_rows(batch["text"])
        has_previous = np.ones(len(word_ids) + 1, bool)
        has_previous[offsets] = False
        left = word_ids[:-1][has_previous[1:-1]]
        right = word_ids[1:][has_previous[1:-1]]
        for row_starts, neighbours, side_positions in (
            (right * DIMENSIONS, left, positions[0]),
            (left * DIMENSIONS, right, positions[1]),
        ):
            for sign, sign_positions in zip(_INDEX_SIGNS, side_positions):
                np.add.at(sums, row_starts + sign_positions[neighbours], sign)
    blocks = enumerate(sums.reshape(_NUM_BLOCKS, _VALUES_PER_BLOCK))
    yield from _blocks_to_batches(
        {block_id: _downcast_sums(block) for block_id, block in blocks if block.any()}
    )


def _merge_blocks(batches: Batches) -> Batches:
    sums: dict[int, np.ndarray] = {}
    for row in tasks.iter_rows(tasks.split_batches(batches, "sums")):
        sums[row["stripe"]] = sums.get(row["stripe"], 0) + _decode_block(row["sums"])
    yield from _blocks_to_batches(
        {block_id: total.astype("<f4") for block_id, total in sums.items()}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def train_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Build the matrix of L2-normalised word vectors from the full ``text`` of every row in ``docs``.

    Each task accumulates partial sums, which are then merged block by block on the executors.
    The mean direction of the context vectors is projected out, since frequent neighbours dominate it.
    """
    schema = "stripe long, sums binary"
    partial_sums_df = tasks.map_batches(
        docs.select(tasks.sanitize_utf8("text")),
        partial(_sum_context_vectors, seed),
        schema,
    )
    totals_df = tasks.map_batches(
        partial_sums_df.repartition("stripe"), _merge_blocks, schema
    )
    context_vectors = np.zeros(
        (_NUM_BLOCKS, ROWS // _NUM_BLOCKS, DIMENSIONS), np.float32
    )
    for block_id, sums in tasks.fetch_rows(totals_df):
        context_vectors[block_id].flat = np.frombuffer(sums, "<f4")
    mean_direction = _l2_normalize(context_vectors.sum(axis=(0, 1), dtype=np.float64))
    for block in context_vectors:
        block[:] = _l2_normalize(
            block - np.outer(block @ mean_direction, mean_direction)
        )
    return context_vectors.reshape(ROWS, DIMENSIONS)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: the mean and standard deviation of its word vectors, then summary features.

    The norm of the mean indicates repetitive text, and the norm of the sum distinguishes it from text
    that is merely short. The cosine similarities between each word and the next two serve the same purpose,
    through their mean and the mean of their eighth power, which counts only close matches. A text with no
    words yields all zeros.
    """
    word_ids, offsets = _hash_words_to_rows(texts)
    sums, squared_sums = np.zeros((2, len(texts), DIMENSIONS))
    cosine_sums, cosine_pow8_sums = np.zeros((2, len(texts), _CONTEXT_RADIUS))
    for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, text_end, _WORDS_PER_STEP):
            with_lookahead = vectors.take(
                word_ids[
                    start : min(start + _WORDS_PER_STEP + _CONTEXT_RADIUS, text_end)
                ],
                axis=0,
            )
            chunk = with_lookahead[:_WORDS_PER_STEP]
            sums[text_idx] += np.einsum("wd->d", chunk)
            squared_sums[text_idx] += np.einsum("wd,wd->d", chunk, chunk)
            for gap in range(_CONTEXT_RADIUS):
                shifted = with_lookahead[gap + 1 :][:_WORDS_PER_STEP]
                cosines = np.einsum("wd,wd->w", chunk[: len(shifted)], shifted)
                cosines_pow4 = np.square(np.square(cosines))
                cosine_sums[text_idx, gap] += cosines.sum()
                cosine_pow8_sums[text_idx, gap] += cosines_pow4 @ cosines_pow4
    word_counts = np.maximum(np.diff(offsets), 1)[:, None]
    sum_norms = np.linalg.norm(sums, axis=1, keepdims=True)
    std = np.sqrt(
        np.maximum(squared_sums / word_counts - np.square(sums / word_counts), 0)
    )
    summary_features = (
        np.hstack([sum_norms, cosine_sums, cosine_pow8_sums]) / word_counts
    )
    return np.hstack(
        [sums / word_counts, std, summary_features, np.log1p(sum_norms)]
    ).astype(np.float32)
