"""Main-text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.article_slots import find_article_blocks
from ringledger.llm.html_tokens import tokenise
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.slot_statistics import ANY_SHAPE, build_wrappers_with_host_stats
from ringledger.llm.tasks import Batches
from ringledger.llm.url_rules import extract_url_host
from ringledger.llm.wrappers import (
    Term,
    merge_wrapper,
    build_expression,
    count_new_terms,
    match,
)
from ringledger.sources.workspace import ScratchSpace, materialise

MAX_WRAPPER_TERMS = 2000

_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string, overflows boolean"
_SALT_BUCKETS = 256
_MAX_BUFFERED_TERMS = 100_000
_MAX_CACHED_WRAPPERS = 128


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_WRAPPER_TERMS) -> DataFrame:
    """Infer wrappers from the pages' ``html``, returning one row per ``host`` and ``shape`` with the ``wrapper`` as JSON.

    Pages with the same shape are first merged map-side. Each host's shapes are then aligned in a
    fixed order in two stages: within salt buckets (``lane``) spread across tasks, then across
    buckets. This keeps a large host from landing in a single task and makes the result independent
    of partitioning. The output is the host's general wrapper, stored under ``ANY_SHAPE``.

    Wrappers are joined to every page, so their growth is capped at ``max_terms``. A host that exceeds
    the cap also gets a shape-specific wrapper for each of its shapes. In both cases, a wrapper's
    statistics cover all of the host's pages.
    """

    def align_buckets(batches: Batches) -> Batches:
        def iter_bucket_wrappers() -> Iterator[tuple[str, int, Term, bool]]:
            for (host, bucket), rows in groupby(
                tasks.iter_rows(batches), itemgetter("host", "lane")
            ):
                yield host, bucket, *_align_shapes(rows, max_terms)

        yield from _to_record_batches(iter_bucket_wrappers())

    def pre_aggregate(batches: Batches) -> Batches:
        yield from _to_record_batches(
            (*record, False) for record in _merge_by_shape(batches)
        )

    host_pages = pages.select(
        extract_url_host(tasks.sanitize_utf8("url")).alias("host"),
        tasks.sanitize_utf8("html"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        general = shapes = scratch.table(
            tasks.map_batches(host_pages, pre_aggregate, _PARTIAL_WRAPPER_SCHEMA)
        )
        for num_buckets in (_SALT_BUCKETS, 1):
            salted = general.withColumn(
                "lane", F.col("shape") % num_buckets
            ).repartition("host", "lane")
            general = tasks.map_batches(
                salted.sortWithinPartitions("host", "lane", "shape"),
                align_buckets,
                _PARTIAL_WRAPPER_SCHEMA,
            )
        general = materialise(
            general.withColumn("shape", F.lit(ANY_SHAPE).cast("long"))
        )
        complete, overflowing = (
            general.filter(F.col("overflows") == flag).drop("overflows")
            for flag in (False, True)
        )
        if overflowing.isEmpty():
            return complete
        shapes = shapes.filter(F.col("shape") != build_expression([]).shape()).drop(
            "overflows"
        )
        return materialise(
            complete.unionByName(
                build_wrappers_with_host_stats(shapes, overflowing, scratch)
            )
        )


def _to_record_batches(wrappers: Iterable[tuple[str, int, Term, bool]]) -> Batches:
    rows = (
        {
            "host": host,
            "shape": shape,
            "wrapper": wrapper.to_json(),
            "overflows": overflows,
        }
        for host, shape, wrapper, overflows in wrappers
    )
    yield from map(
        pa.RecordBatch.from_pylist,
        tasks.batch_items(rows, lambda row: len(row["wrapper"])),
    )


def _merge_by_shape(batches: Batches) -> Iterator[tuple[str, int, Term]]:
    buffer: dict[tuple[str, int], Term] = {}
    buffered_terms = 0
    for row in tasks.iter_rows(tasks.split_batches(batches, "html")):
        page = build_expression(tokenise(row["html"]))
        existing = buffer.setdefault((row["host"], page.shape()), page)
        if existing is not page:
            merge_wrapper(existing, page)
        elif (buffered_terms := buffered_terms + page.size()) > _MAX_BUFFERED_TERMS:
            yield from ((*key, wrapper) for key, wrapper in buffer.items())
            buffer, buffered_terms = {}, 0
    yield from ((*key, wrapper) for key, wrapper in buffer.items())


def _align_shapes(rows: Iterable[dict], max_terms: int) -> tuple[Term, bool]:
    """Merge the shapes that fit within ``max_terms``. Return the wrapper and whether the host needs shape-specific ones."""
    wrapper, overflows = None, False
    for _, shape_rows in groupby(rows, itemgetter("shape")):
        first_row = next(shape_rows)
        shape_wrapper = Term.from_json(first_row["wrapper"])
        overflows |= first_row["overflows"]
        for row in shape_rows:
            merge_wrapper(shape_wrapper, Term.from_json(row["wrapper"]))
        if not shape_wrapper.children:
            continue
        if not wrapper:
            wrapper = shape_wrapper
        elif (
            new_terms := count_new_terms(wrapper, shape_wrapper)
        ) and wrapper.size() + new_terms > max_terms:
            overflows = True
        else:
            merge_wrapper(wrapper, shape_wrapper)
    wrapper = wrapper or build_expression([])
    return wrapper, overflows or wrapper.size() > max_terms


def _add_shapes(batches: Batches) -> Batches:
    for batch in tasks.split_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["by_shape"].to_pylist())
        shapes = [
            build_expression(tokenise(html)).shape() if by_shape else ANY_SHAPE
            for html, by_shape in pages
        ]
        yield batch.drop_columns("by_shape").append_column(
            "shape", pa.array(shapes, pa.int64())
        )


def _with_wrappers(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its shape-specific ``wrapper``, falling back to the host's general wrapper."""
    if "shape" not in wrappers.columns:
        wrappers = wrappers.withColumn("shape", F.lit(ANY_SHAPE))
    general = prepare_lookup_table(
        wrappers.filter(F.col("shape") == ANY_SHAPE).select("host", "wrapper")
    )
    shape_specific = wrappers.filter(F.col("shape") != ANY_SHAPE).select(
        "host", "shape", F.col("wrapper").alias("own")
    )
    if shape_specific.isEmpty():
        return host_pages.join(general, "host", "left")
    hosts = prepare_lookup_table(
        shape_specific.select("host", F.lit(True).alias("by_shape")).distinct()
    )
    flagged = host_pages.join(hosts, "host", "left").select(
        *host_pages.columns, "by_shape"
    )
    with_shape = tasks.map_batches(
        flagged,
        _add_shapes,
        f"{tasks.columns_to_ddl(host_pages, *host_pages.columns)}, shape long",
    )
    joined = with_shape.join(
        prepare_lookup_table(shape_specific), ["host", "shape"], "left"
    ).join(general, "host", "left")
    return joined.select(
        *host_pages.columns, F.coalesce("own", "wrapper").alias("wrapper")
    )


def main_text(html: str | None, wrapper: Term | None) -> str:
    """Return the page text that matches the wrapper's article slots, one block per line."""
    tokens = tokenise(html)
    page = build_expression(tokens)
    if wrapper:
        match(page, wrapper)
    return "\n".join(tokens[position].text for position in find_article_blocks(page))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length in code points (``n_chars``) for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to single
    spaces, and blocks are joined with newlines in document order. ``<br>`` ends a block.

    ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``.

    Null or empty HTML, or a page without an article, yields empty text. Malformed markup is repaired.
    URLs without a host are grouped as a single host. Null ids and duplicate rows are preserved, and
    duplicate pages do not cause their article to be treated as part of the template. Empty input
    returns no rows. Other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Batches:
        parse_wrapper = lru_cache(_MAX_CACHED_WRAPPERS)(Term.from_json)
        for batch in tasks.split_batches(batches, "html"):
            parsed_wrappers = (
                parse_wrapper(wrapper.as_py()) if wrapper.is_valid else None
                for wrapper in batch["wrapper"]
            )
            texts = pa.array(
                map(main_text, batch["html"].to_pylist(), parsed_wrappers), pa.string()
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    url = tasks.sanitize_utf8("url")
    host_pages = pages.select(
        "page_id", url, extract_url_host(url).alias("host"), tasks.sanitize_utf8("html")
    )
    joined = _with_wrappers(
        host_pages, infer_wrappers(pages) if wrappers is None else wrappers
    )
    schema = f"{tasks.columns_to_ddl(host_pages, 'page_id', 'url')}, text string"
    texts = tasks.map_batches(joined.drop("host"), extract_batches, schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
