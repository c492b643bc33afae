import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringledger.llm import network, queries, random_indexing
from ringledger.llm.quality import drop_low_quality, train_quality_model
from ringledger.llm.random_indexing import (
    DIMENSIONS,
    pool_word_vectors,
    train_word_vectors,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset, collect_by_key

LABELS_SCHEMA = "doc_id long, quality int"


def _generate_uppercase_text(seed: int) -> str:
    # Synthetic spam for the tests.
    return "!! ".join(generate_text(seed, 40).upper().split())


def test_words_with_identical_contexts_get_identical_vectors(spark, monkeypatch):
    texts = list(
        map(
            " ".join, product(("we", "they"), ("buy", "sell"), ("the car", "the house"))
        )
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    vectors = train_word_vectors(docs)
    buy, sell, car = pool_word_vectors(vectors, pa.array(["buy", "sell", "car"]))[
        :, :DIMENSIONS
    ]
    assert buy @ sell == pytest.approx(1) and buy @ car < 0.5
    assert np.array_equal(train_word_vectors(docs.coalesce(1)), vectors)

    unchunked = pool_word_vectors(vectors, pa.array([" ".join(texts)]))
    monkeypatch.setattr(random_indexing, "_WORDS_PER_STEP", 5)
    assert pool_word_vectors(vectors, pa.array([None, " ".join(texts)]))[
        1:
    ] == pytest.approx(unchunked, abs=1e-5)


@pytest.mark.parametrize(
    ("largest", "width"),
    [(1, 1), (127, 1), (128, 2), (2**15, 4), (2**31 - 1, 4), (2**31, 8)],
)
def test_context_sums_round_trip_in_smallest_integer_type(largest, width):
    sums = np.resize(
        np.array([largest, 0, -largest], np.int64), random_indexing._VALUES_PER_BLOCK
    )
    encoded = random_indexing._downcast_sums(sums).tobytes()
    assert len(encoded) == width * len(sums) and np.array_equal(
        random_indexing._decode_block(encoded), sums
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    model = network.fit_network(
        features[:2000], labels[:2000], hidden_units=16, steps=1500, seed=0
    )
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    true_labels = collect_by_key(labels, "doc_id", "quality")
    results = collect_by_key(
        queries.quality_scores(spark, data_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert len(results) == docs.count()
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    assert (
        np.mean(
            [
                results[n][2] == label
                for n, label in true_labels.items()
                if results[n][0]
            ]
        )
        >= 0.95
    )

    docs.repartition(3).withColumn("source", F.lit("other")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = [
        (n, 1 - label if results[n][0] else label) for n, label in true_labels.items()
    ]
    make_df(spark, LABELS_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    retrained_scores = collect_by_key(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert retrained_scores == pytest.approx(
        {n: score for n, (_, score, _) in results.items()}, abs=1e-9
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_labels(spark):
    good_rows = [(n, generate_text(n, 60)) for n in range(60)]
    bad_rows = [(100 + n, _generate_uppercase_text(n)) for n in range(60)]
    label_rows = [
        *((n, 1) for n, _ in good_rows),
        *((n, 0) for n, _ in bad_rows),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 1),
    ]
    corpus = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *good_rows,
            *bad_rows,
            *good_rows[:3],
            *((None, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    training_dfs = map(
        with_clashing_columns, (corpus, make_df(spark, LABELS_SCHEMA, label_rows))
    )
    model = train_quality_model(*training_dfs, max_training_rows=80, steps=300)

    scores = [
        row[0]
        for row in make_df(spark, DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS))
        .select(model.score())
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[:3] == [0, 0, 0]
    expected_rows = [
        *[(1, generate_text(500, 50))] * 2,
        (None, generate_text(501, 200_000)),
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*expected_rows, (2, _generate_uppercase_text(502))],
        )
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(expected_rows)


def test_model_without_training_data_rejects_only_empty_texts(spark):
    model = train_quality_model(
        make_df(spark, DOCUMENTS_SCHEMA), make_df(spark, LABELS_SCHEMA)
    )
    assert collect_multiset(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "text"), (2, None)]).select(model.score())
    ) == {(0.5,): 1, (0.0,): 1}
