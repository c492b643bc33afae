from collections import Counter

import pytest

import corpus_pipeline
from ringledger.llm import queries
from ringledger.llm.token_records import TokenRecords
from ringledger.sources.workspace import materialise
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    reference_token_ids,
    with_clashing_columns,
)
from tests.rows import collect_multiset

TABLES = ("documents", "labels", "benchmark")


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    documents, labels, benchmark = (
        queries.read_table(spark, data_dir, name) for name in TABLES
    )
    items = [row.text for row in benchmark.collect()]
    labelled_rows = (
        documents.join(labels, "doc_id")
        .filter("n_chars > 1000")
        .orderBy("doc_id")
        .collect()
    )
    good_texts = list(
        {
            row.text[-300:-200]: row.text for row in labelled_rows if row.quality == 1
        }.values()
    )
    good_texts = [
        text for text in good_texts if not any(item[:40] in text for item in items)
    ][:12]
    spam_text = next(
        row.text for row in labelled_rows if row.quality == 0 and "!!" in row.text
    )
    clean_rows = [
        (n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(good_texts[:-1])
    ]
    bad_rows = [
        (100, spam_text),
        (101, good_texts[0].replace(" ", "  ")),
        clean_rows[1],
        (102, f"{good_texts[-1]} {items[0]}"),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, clean_rows + bad_rows)
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialise(
                stage(spark, stage_outputs[-1] if stage_outputs else docs, data_dir)
            )
        )
    assert all(df.columns == docs.columns for df in stage_outputs[:-1])
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_outputs]
    clean_ids = [n for n, _, _ in clean_rows]
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 1, 101, 102]),
        [*clean_ids, 102],
        clean_ids,
    ]
    assert set(ids_by_stage[3]) <= set(clean_ids) and max(
        Counter(ids_by_stage[3]).values()
    ) in (2, 3)
    expected_token_counts = Counter(
        (row.doc_id, len(reference_token_ids(row.text)) + 1)
        for row in stage_outputs[3].collect()
    )
    assert (
        collect_multiset(stage_outputs[4], "doc_id", "n_tokens")
        == expected_token_counts
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_empty_input(spark, tiny_dir, stage):
    assert stage(spark, make_df(spark, DOCUMENTS_SCHEMA), tiny_dir).collect() == []


def test_end_to_end_run_with_edge_case_rows_writes_readable_records(
    spark, tiny_dir, tmp_path
):
    edge_case_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    for name in TABLES:
        df = queries.read_table(spark, tiny_dir, name)
        df = (
            df.unionByName(edge_case_df, allowMissingColumns=True)
            if name == "documents"
            else df
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
    assert result.count() > 100
    assert collect_multiset(result) == collect_multiset(
        TokenRecords(spark, str(tmp_path / "tokens")).read_shuffled(
            seed=0, with_ids=False
        )
    )
