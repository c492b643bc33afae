"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringledger.llm import tasks
from ringledger.llm.groups import with_component_minimum
from ringledger.llm.hamming_trie import KEY_BITS, MAX_NODE_KEYS, find_spanning_edges
from ringledger.llm.lookups import filter_by_decisions, text_hash
from ringledger.llm.tasks import Batches
from ringledger.sources.workspace import ScratchSpace, materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated
    shingles. Lowercasing and whitespace splitting are ASCII-only. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(KEY_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        chunk = np.fromiter(hashes, "<u8", min(_SHINGLES_PER_CHUNK, n_shingles - start))
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, KEY_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_node_keys: int
) -> DataFrame:
    """Return each row's key, its fingerprint (``node``) and the key of its group's canonical row (``keeper``)."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in tasks.split_batches(batches, "text"):
            hashes = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(np.array(hashes, np.uint64).view(np.int64))
            )

    texts = docs.select(
        "doc_id", text_hash(), F.col("text").cast("string").cast("binary")
    )
    schema = f"{tasks.columns_to_ddl(texts, 'doc_id', 'text_hash')}, node long"
    fingerprints = materialise(tasks.map_batches(texts, add_fingerprints, schema))

    # Exact duplicates share a fingerprint, so grouping by it inserts them into the trie only once.
    doc_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = scratch.table(
            fingerprints.groupBy("node").agg(F.min(doc_key).alias("first"))
        )
        edges = find_spanning_edges(nodes.select("node"), max_distance, max_node_keys)
        canonical = materialise(
            with_component_minimum(nodes, edges, "first", "keeper", scratch).select(
                "node", "keeper"
            )
        )
    return fingerprints.join(canonical, "node")


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_keys: int = MAX_NODE_KEYS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``,
    the minimum ``doc_id`` in its group. The texts are scanned once and never shuffled.
    ``max_node_keys`` limits the work per task and does not affect the result.

    Null and blank texts have fingerprint 0 and are grouped like any other. Rows with a null id are
    assigned to a group, but its ``component_id`` is null only if all of its ids are null.
    Duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
    """
    hex_fingerprint = F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint")
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, max_node_keys)
    return grouped.select(
        "doc_id", hex_fingerprint, F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_simhash_groups` group, with all columns of ``docs``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by the smallest text
    hash, then by the smallest hash of the whole row.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, MAX_NODE_KEYS)
    is_canonical = F.expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
    ).alias("keeps")
    duplicate_keys = materialise(
        grouped.groupBy("doc_id", "text_hash", is_canonical)
        .count()
        .filter("NOT keeps OR count > 1")
    )
    unique_docs = filter_by_decisions(docs, duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("keeps")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = filter_by_decisions(docs, tied_keys, "semi").select(
        F.struct("*").alias("row"), "doc_id", text_hash()
    )
    deduped = tied_docs.groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))
