import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringledger.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from ringledger.llm.prefix_sums import with_exclusive_prefix_sum
from ringledger.llm.queries import MIX_RECIPE
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset, collect_by_key

ROWS = [
    *((n, generate_text(n, 5 + n % 40), "large") for n in range(120)),
    *((200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(300, "the same row again and yet again", "repeats")] * 400,
    (None, generate_text(1, 30_000), "one long text"),
    (400, "tiny source", "Capital"),
    (401, None, "wordless"),
]


def _words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sum_handles_skewed_group_with_tied_keys(spark):
    rows = [
        *(("large", n // 50, 1) for n in range(200)),
        (None, 2, 7),
        (None, 1, 5),
        ("small", 0, 3),
    ]
    sizes_df = make_df(spark, "name string, key long, size long", rows)
    prefix_sums_df = with_exclusive_prefix_sum(
        sizes_df, ["name"], ["key"], "size", "before"
    )
    assert collect_multiset(prefix_sums_df, "name", "key", "before") == Counter(
        [
            *(("large", n // 50, n) for n in range(200)),
            (None, 1, 0),
            (None, 2, 5),
            ("small", 0, 0),
        ]
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    sources = make_df(
        spark,
        "source string, source_size long",
        [("a", 90), ("Z", 10), (None, 500), ("b", 400)],
    )
    assert collect_by_key(
        compute_source_targets(sources, MIX_RECIPE), "source", "target"
    ) == pytest.approx({"Z": 30, "a": 970 * 2 / 8, "b": 970 / 8, None: 970 * 5 / 8})
    named_weights_config = MixConfig({"Z": 50, "a": 10, None: 10}, share=0.9)
    assert collect_by_key(
        compute_source_targets(sources, named_weights_config), "source", "target"
    ) == pytest.approx({"Z": 30, "a": 270, "b": 0, None: 600})
    over_capacity_config = MixConfig({"a": 1}, share=5, max_epochs=2)
    assert collect_by_key(
        compute_source_targets(sources, over_capacity_config), "source", "target"
    ) == {"Z": 0, "a": 180, "b": 0, None: 0}


@pytest.mark.usefixtures("as_if_large")
def test_plan_meets_source_targets_and_mix_matches_plan(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, ROWS).withColumn("n_chars", F.length("text"))
    )
    plan = plan_mix(docs, MIX_RECIPE).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (n, _words(t), s) for n, t, s in ROWS
    )
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert max(epochs, default=0) <= min(3, min(epochs, default=0) + 1)
        assert sum(not num_epochs.is_integer() for num_epochs in epochs) <= 1

    mixed_df = mix_documents(docs.repartition(3), MIX_RECIPE)
    assert mixed_df.columns == docs.columns
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    original_texts = {n: text for n, text, _ in ROWS}
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert (original_texts[row.doc_id] or "").startswith(row.text or "")
        assert row.n_chars == (None if row.text is None else len(row.text))
        actual_counts[row.doc_id] += _words(row.text)
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_cutoff_within_duplicate_rows_meets_budget_exactly(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, " a b\nc d ", "only")] * 10)
    assert collect_multiset(
        mix_documents(docs, MixConfig([1], share=0.35)), "text"
    ) == {(" a b\nc d ",): 3, (" a b",): 1}


@pytest.mark.parametrize(("share", "text"), [(0.05, " a b"), (0.1, " a b\nc d ")])
def test_cutoff_at_first_duplicate_row_excludes_remaining_duplicates(
    spark, share, text
):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, " a b\nc d ", "only")] * 10)
    assert collect_multiset(
        mix_documents(docs, MixConfig([1], share=share)), "text"
    ) == {(text,): 1}


def test_distinct_rows_are_mixed_in_one_scan_and_truncated_only_in_last_epoch(
    spark, tmp_path
):
    make_df(
        spark, DOCUMENTS_SCHEMA, [(n, "a b c d", "only") for n in range(10)]
    ).write.parquet(str(tmp_path / "docs"))
    mixed_df = mix_documents(
        spark.read.parquet(str(tmp_path / "docs")), MixConfig([1], share=2.35)
    )
    assert "Union" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert collect_multiset(mixed_df, "text") == {("a b c d",): 23, ("a b",): 1}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(make_df(spark, DOCUMENTS_SCHEMA), MIX_RECIPE).collect() == []
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])
