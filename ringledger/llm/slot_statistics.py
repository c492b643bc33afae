"""Host-level statistics for hosts whose page shapes do not fit into a single wrapper.

Each term is assigned an aggregation key (``place``): the term it aligns with in the host's general
wrapper, or else its path from the nearest aligned element. Spark aggregates the statistics by that
key, so each page is counted once and no task holds all the terms of a host.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from ringledger.llm import tasks
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.tasks import Batches
from ringledger.llm.wrappers import GROUP, MAX_SAMPLE_HASHES, Term, match
from ringledger.sources.workspace import ScratchSpace

# Sentinel shape id for a host's general wrapper. It never matches a real page's shape.
ANY_SHAPE = -1

_NUM_SALT_BUCKETS = 256
_MAX_CACHED_WRAPPERS = 32
_TERM_STATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "position": pa.int64(),
        "place": pa.int64(),
        "pages": pa.int64(),
        "chars": pa.int64(),
        "values": pa.list_(pa.int64()),
        "articles": pa.list_(pa.int64()),
    }
)


def build_wrappers_with_host_stats(
    shapes: DataFrame, general_wrappers: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``general_wrappers`` plus one wrapper per shape of their hosts, all with host-level statistics.

    The pages of one shape may be spread over several rows of ``shapes``.
    """
    general_lookup = prepare_lookup_table(
        general_wrappers.select("host", F.col("wrapper").alias("general"))
    )
    wrappers = shapes.unionByName(general_wrappers).join(general_lookup, "host")
    stats = scratch.table(
        tasks.map_batches(
            wrappers, _emit_term_stats, from_arrow_schema(_TERM_STATS_SCHEMA).toDDL()
        )
    )
    totals = scratch.table(
        _aggregate_term_stats(
            _aggregate_term_stats(stats, F.col("shape") % _NUM_SALT_BUCKETS)
        )
    )

    terms = scratch.table(
        stats.select("host", "shape", "position", "place").join(
            totals, ["host", "place"]
        )
    )
    sorted_totals = F.array_sort(
        F.collect_set(F.struct("position", "pages", "chars", "values", "articles"))
    )
    shape_totals = terms.groupBy("host", "shape").agg(
        F.to_json(sorted_totals).alias("totals")
    )
    shape_wrappers = wrappers.groupBy("host", "shape").agg(
        F.min("wrapper").alias("wrapper")
    )
    joined = shape_wrappers.join(shape_totals.hint("merge"), ["host", "shape"])
    return tasks.map_batches(
        joined, _apply_term_stats, "host string, shape long, wrapper string"
    )


def _map_term_positions(shape_wrapper: Term, general_wrapper: Term) -> dict[Term, int]:
    general_positions = {
        term: position for position, term in enumerate(general_wrapper.walk())
    }
    match(shape_wrapper, general_wrapper)
    term_keys = {shape_wrapper: general_positions[general_wrapper]}
    label_counts = Counter()

    def visit(parent: Term, parent_key: int) -> None:
        for term in parent.children:
            if term.learnt in general_positions:
                term_keys[term] = general_positions[term.learnt]
            else:
                label_counts[parent_key, term.label] += 1
                term_keys[term] = (
                    xxh64_intdigest(
                        json.dumps(
                            [
                                parent_key,
                                term.label,
                                label_counts[parent_key, term.label],
                            ]
                        )
                    )
                    >> 1
                )
            # Groups pass on their parent's key, so a sequence gets the same keys whether or not this shape repeats it.
            visit(term, parent_key if term.label.tag == GROUP else term_keys[term])

    visit(shape_wrapper, term_keys[shape_wrapper])
    return term_keys


def _emit_term_stats(batches: Batches) -> Batches:
    def iter_term_rows() -> Iterator[tuple]:
        parse_cached = lru_cache(_MAX_CACHED_WRAPPERS)(Term.from_json)
        for row in tasks.iter_rows(batches):
            shape_key, wrapper = (row["host"], row["shape"]), Term.from_json(
                row["wrapper"]
            )
            if row["shape"] == ANY_SHAPE:
                # Emit zero counts: the general wrapper's pages are already counted under their own shapes.
                yield from (
                    (*shape_key, position, position, 0, 0, [], [])
                    for position in range(wrapper.size())
                )
                continue
            term_keys = _map_term_positions(wrapper, parse_cached(row["general"]))
            for position, term in enumerate(wrapper.walk()):
                yield *shape_key, position, term_keys[
                    term
                ], term.pages, term.chars, term.values, term.articles

    for rows in tasks.batch_items(iter_term_rows(), len):
        yield pa.record_batch(list(map(list, zip(*rows))), _TERM_STATS_SCHEMA)


def _aggregate_term_stats(stats: DataFrame, *extra_keys: Column) -> DataFrame:
    def bottom_k(name: str, k: int) -> Column:
        return F.slice(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))), 1, k
        ).alias(name)

    sums = (F.sum(name).alias(name) for name in ("pages", "chars"))
    return stats.groupBy("host", "place", *extra_keys).agg(
        *sums, bottom_k("values", 2), bottom_k("articles", MAX_SAMPLE_HASHES)
    )


def _apply_term_stats(batches: Batches) -> Batches:
    def apply_totals(wrapper_json: str, totals_json: str) -> str:
        wrapper = Term.from_json(wrapper_json)
        for term, total in zip(wrapper.walk(), json.loads(totals_json), strict=True):
            term.pages, term.chars = total["pages"], total["chars"]
            term.values, term.articles = total["values"], total["articles"]
        return wrapper.to_json()

    for batch in tasks.split_batches(batches, "totals"):
        wrappers = pa.array(
            map(
                apply_totals, batch["wrapper"].to_pylist(), batch["totals"].to_pylist()
            ),
            pa.string(),
        )
        yield batch.select(["host", "shape"]).append_column("wrapper", wrappers)
