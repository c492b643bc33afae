"""Test that sliced windows match a plain Python reference and split skewed keys into multiple slices."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ringledger.operators.sequences import (
    SLICE_COLUMN,
    RunningAggregate,
    SequenceWindow,
    number_rows,
)
from ringledger.schemas import INT, TEXT, columns
from tests.rows import collect_multiset, table

SCHEMA = columns(key=TEXT, at=INT, value=INT)


@pytest.fixture(scope="module")
def steps():
    rng = random.Random(1)
    keys = ["large"] * 200 + [None] * 150 + [f"small {n % 40}" for n in range(100)]
    positions = rng.sample(range(10_000), len(keys))
    return [
        (key, position, rng.choice([None, *range(-9, 10)]))
        for key, position in zip(keys, positions, strict=True)
    ]


@pytest.fixture(params=["plain", "sliced"])
def fitted(request, spark, steps):
    if request.param == "sliced":
        request.getfixturevalue("eager_slicing")
    df = table(spark, SCHEMA, *steps)
    window = SequenceWindow.fit(df, ["key"], ["at"])
    assert len(window.large_key_hashes) == (2 if request.param == "sliced" else 0)
    return window, df


def _group_into_sequences(steps):
    sorted_steps = sorted(steps, key=lambda step: (step[0] or "", step[1]))
    return [
        list(sequence)
        for _, sequence in groupby(sorted_steps, key=lambda step: step[0])
    ]


def test_lead_and_lag_match_reference(fitted, steps):
    window, df = fitted
    expected = Counter()
    for sequence in _group_into_sequences(steps):
        padded = [(None,) * 3, *sequence, (None,) * 3]
        expected.update(
            (curr[1], prev[1], nxt[1], nxt[2])
            for prev, curr, nxt in zip(padded, padded[1:], padded[2:], strict=False)
        )

    result_df = window.reversed().with_next(
        window.with_next(df, ["at", "value"]), ["at"], "previous"
    )
    assert (
        collect_multiset(result_df, "at", "previous.at", "next.at", "next.value")
        == expected
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_aggregates_over_preceding_rows_match_reference(fitted, steps, backwards):
    window, df = fitted
    expected = Counter()
    for sequence in _group_into_sequences(steps):
        preceding = []
        for _, position, value in reversed(sequence) if backwards else sequence:
            expected[
                position,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            ] += 1
            preceding += [] if value is None else [value]

    result_df = (window.reversed() if backwards else window).with_preceding(
        df,
        total=RunningAggregate.total("value"),
        most=RunningAggregate.greatest("value"),
        least=RunningAggregate.least("value"),
    )
    assert collect_multiset(result_df, "at", "total", "most", "least") == expected


@pytest.mark.usefixtures("eager_slicing")
def test_skewed_key_with_identical_rows_is_split_into_slices(spark):
    skewed_df = spark.range(0, 4000, numPartitions=16).select(
        F.lit("same").alias("key"), F.lit(1).alias("at")
    )
    window = SequenceWindow.fit(skewed_df, ["key"], ["at"])

    assert (
        max(collect_multiset(window.split(skewed_df)[1], SLICE_COLUMN).values()) <= 1000
    )
    assert collect_multiset(window.with_next(skewed_df, ["at"]), "next.at") == {
        (1,): 3999,
        (None,): 1,
    }


@pytest.mark.usefixtures("eager_slicing")
def test_number_rows_assigns_global_row_numbers(spark):
    numbered = number_rows(
        spark.range(500).selectExpr("id * 7 % 500 AS value"), ["value"], "position"
    )
    assert collect_multiset(numbered) == Counter(
        (value, value + 1) for value in range(500)
    )
