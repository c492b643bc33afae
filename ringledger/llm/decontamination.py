"""Benchmark decontamination: detect and remove documents that contain benchmark items."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.containment import ContainmentRule, ContainmentIndex
from ringledger.llm.lookups import filter_by_decisions, prepare_lookup_table, text_hash
from ringledger.llm.prefix_sums import with_exclusive_prefix_sum
from ringledger.llm.tasks import Batches
from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import new_run_path

BLOCK_BYTES = 32 << 20

_SIGNATURE_BYTES = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_hash``) and matched ``item_id``, with the exact ``containment``.

    Benchmark items are sorted by size and indexed in blocks of ``block_bytes``, counting both text
    and signatures. Each block is broadcast for one full scan of the documents, which are never shuffled.

    Null or blank texts match nothing, and items with fewer words than a shingle are never matched.
    Null ids are passed through. Duplicate rows in either table count once. Either table may be
    empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = (
        benchmark.select("item_id", tasks.sanitize_utf8("text"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    items = items.withColumn("cost", F.octet_length("text") + _SIGNATURE_BYTES)
    items = with_exclusive_prefix_sum(items, [], ["cost"], "cost", "before")
    items = items.withColumn("block", F.floor(F.col("before") / block_bytes))
    last_block = items.agg(F.max("block")).first()[0] or 0

    texts = docs.select("doc_id", text_hash(), tasks.sanitize_utf8("text"))
    key_ddl = tasks.columns_to_ddl(texts, "doc_id", "text_hash")
    schema = f"{key_ddl}, {tasks.columns_to_ddl(items, 'item_id')}, containment double"
    output_dir = new_run_path(spark, "leaks")
    for block_id in range(last_block + 1):
        block = (
            items.filter(F.col("block") == block_id).select("item_id", "text").toArrow()
        )
        index = ContainmentIndex(
            block["text"].combine_chunks(), rule or ContainmentRule()
        )
        broadcast_index = spark.sparkContext.broadcast(
            (index, block["item_id"].combine_chunks())
        )
        tasks.map_batches(
            texts, partial(_search_batches, broadcast_index), schema
        ).write.parquet(f"{output_dir}/block-{block_id}")
        broadcast_index.unpersist()
    matches = spark.read.schema(schema).parquet(f"{output_dir}/block-*")
    return matches.groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("containment").alias("containment")
    )


def _search_batches(shared: Broadcast, batches: Batches) -> Batches:
    index, item_ids = shared.value
    for batch in tasks.split_batches(batches, "text"):
        for matches in tasks.batch_items(index.search(batch["text"]), len):
            row_indices, item_indices, scores = map(list, zip(*matches))
            matched = (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("item_id", item_ids.take(item_indices))
            )
            yield matched.append_column("containment", pa.array(scores))


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count (``n_items``) for each row of ``docs``.

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties broken
    by the smallest id; for a clean document they are null and 0. Edge cases are handled as in
    :func:`find_contamination`.
    """
    best_match = F.min(
        F.struct((-F.col("containment")).alias("lack"), "item_id")
    ).alias("best")
    matches = (
        find_contamination(docs, benchmark, rule)
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    joined = join_null_safe(
        docs.select("doc_id", text_hash()),
        prepare_lookup_table(matches),
        ["doc_id", "text_hash"],
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.lack, 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in :func:`find_contamination`, keeping all columns."""
    return filter_by_decisions(
        docs,
        find_contamination(docs, benchmark, rule)
        .select("doc_id", "text_hash")
        .distinct(),
        "anti",
    )
