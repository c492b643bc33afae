"""Weighted source mixing with exact word budgets, using only DataFrame functions.

Each source gets a word budget and is repeated for as many full epochs as fit in it. To fill the
remainder, its documents are sorted by hash and cut off where the running total reaches the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.prefix_sums import with_exclusive_prefix_sum
from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned
    cyclically to the sources in code-point order, nulls last. The total budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def _sort_key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key")


def _words_within_budget(budget: Column) -> Column:
    """Return how many of a document's words fall within the first ``budget`` words in sort order."""
    return F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("before")))


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_source)).cast("array<string>"),
            F.lit(list(by_source.values())),
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(weight_map[F.col("source")])
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_exclusive_prefix_sum(
        sources.withColumn("one", F.lit(1)),
        [],
        [F.asc_nulls_last("source")],
        "one",
        "rank",
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each row of ``source`` and ``source_size``.

    Each iteration redistributes the shortfall of capped sources among the others. This can push more
    sources over their cap but never uncaps one, so the loop terminates.
    """
    sources = materialise(_with_source_weights(sources, config.weights))
    max_words = (F.col("source_size") * config.max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        sum_cols = (
            F.col("source_size"),
            F.when(is_capped, max_words).otherwise(0),
            F.when(~is_capped, F.col("weight")),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        next_words_per_weight = (
            (total_words * config.share - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes_df = docs.select(
        "doc_id", "source", _sort_key(config), word_count(F.col("text")).alias("size")
    )
    offsets_df = with_exclusive_prefix_sum(
        sizes_df, ["source"], ["key"], "size", "before"
    )
    sources = offsets_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets_df = compute_source_targets(sources, config).withColumn(
        "budget", F.round("target").cast("long")
    )
    budgets_df = budgets_df.withColumn(
        "epochs", F.expr("budget DIV greatest(source_size, 1)")
    )
    budgets_df = budgets_df.withColumn(
        "rest", F.col("budget") - F.col("epochs") * F.col("source_size")
    )
    return join_null_safe(offsets_df, prepare_lookup_table(budgets_df), ["source"])


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words the mix takes from each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of its source,
    ``taken`` (including repeats) and ``source``. For each source, ``taken`` sums to the rounded target.
    The text is scanned once and never shuffled, and the result does not depend on partitioning.

    Null text counts as zero words, and a null source is treated as a separate source. Rows with null ids
    and duplicate rows are treated as ordinary documents; among exact duplicates, any one may be truncated.
    Empty input returns no rows. Other columns are ignored.
    """
    words_taken = F.col("epochs") * F.col("size") + _words_within_budget(F.col("rest"))
    return _plan(docs, config).select(
        "doc_id", "size", "source_size", "target", words_taken.alias("taken"), "source"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of the mix described by :func:`plan_mix`, with all columns of ``docs``.

    A row appears once per epoch that includes it and keeps its ``doc_id``. One text per source may be
    truncated at a word boundary, in which case ``n_chars`` is updated if that column exists. Rows with
    no words are included or dropped together with their neighbours in the sort order.

    Each row only needs to be compared with its source's cutoff, so the text is joined to a per-source
    lookup table in one additional scan. A further scan is needed only when a cutoff falls among
    duplicate rows, to break the tie.
    """
    cutoffs_df = prepare_lookup_table(_find_epoch_cutoffs(_plan(docs, config)))
    keyed_df = join_null_safe(
        docs.select(F.struct("*").alias("row"), "source", _sort_key(config)),
        cutoffs_df,
        ["source"],
    )
    at_cutoff = F.col("key") == F.col("cut.key")

    in_last_epoch = (F.col("key") < F.col("cut.key")) | (at_cutoff & ~F.col("is_tied"))
    num_copies = (F.col("epochs") + F.when(in_last_epoch, 1).otherwise(0)).cast("int")
    repeated_df = keyed_df.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias("epoch", "unused")
    )
    should_truncate = (
        at_cutoff
        & (F.col("epoch") == F.col("epochs"))
        & (F.col("cut.words") < F.col("cut.size"))
    )
    mixed_df = _unpack_and_truncate(repeated_df, should_truncate, F.col("cut.words"))
    if cutoffs_df.filter("is_tied").isEmpty():
        return mixed_df

    tied_df = keyed_df.filter(at_cutoff & F.col("is_tied")).withColumn(
        "size", word_count(F.col("row.text"))
    )
    tied_df = with_exclusive_prefix_sum(tied_df, ["source"], ["key"], "size", "before")
    tied_df = tied_df.withColumn(
        "taken", _words_within_budget(F.col("cut.words"))
    ).filter("taken > 0")
    return mixed_df.union(
        _unpack_and_truncate(tied_df, F.col("taken") < F.col("size"), F.col("taken"))
    )


def _find_epoch_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Find the cutoff of each source's last epoch, and whether several rows share its sort key (``is_tied``).

    The ``cut`` struct holds that ``key``, the total ``words`` to take from those rows and the ``size`` of the first.
    """
    remaining_words = (F.col("rest") - F.col("before")).alias("words")
    last_included = F.max(
        F.when(
            (remaining_words > 0) & (F.col("size") > 0),
            F.struct("key", remaining_words, "size"),
        )
    )
    first_excluded = F.min(F.when(remaining_words <= 0, F.col("key")))
    cutoffs_df = plan_df.groupBy("source", "epochs").agg(
        last_included.alias("cut"), first_excluded.alias("next_key")
    )
    return cutoffs_df.selectExpr(
        "source",
        "epochs",
        "cut",
        "(cut.words > cut.size OR next_key = cut.key) IS TRUE AS is_tied",
    )


def _unpack_and_truncate(
    df: DataFrame, should_truncate: Column, max_words: Column
) -> DataFrame:
    """Expand the ``row`` struct into columns, truncating the text to ``max_words`` where ``should_truncate`` is true."""
    row_schema = df.schema["row"].dataType
    truncated_text = F.array_join(
        F.slice(F.split("row.text", _WORD_END_PATTERN), 1, max_words.cast("int")), ""
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in row_schema.names:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(row_schema["n_chars"].dataType)
        )
    return df.select(
        F.when(should_truncate, truncated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")
