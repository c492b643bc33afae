"""Test the physical plan properties required to run at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringledger.callers.sketches import shared_callers
from ringledger.deliveries import current_calls
from ringledger.legacy.report import build_legacy_report
from ringledger.mart.metrics import build_mart
from ringledger.mart.rollup import build_hourly_rollup
from ringledger.models.categorical import CategoricalModel, category
from ringledger.operators.joins import semi_join
from ringledger.plans.corrections import find_newer_versions
from ringledger.quality.redelivery import reconcile_volumes
from ringledger.session import session_settings
from ringledger.sources.workspace import ScratchSpace
from ringledger.users.duplicates import find_duplicate_users
from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import day

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_mart_scans_calls_once_and_shuffles_once(inputs, explain):
    plan = explain(build_mart(inputs.calls, inputs.dictionary, inputs.targets))
    operators = _extract_plan_operators(plan)

    assert plan.count("call_detail.parquet") == 1
    assert operators.count("Exchange") == 1
    assert operators.count("BroadcastHashJoin") == 2
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "custom1" not in plan
    assert "EqualTo(caller_phone_type,EXTERNAL)" in plan


def test_mart_codegen_stays_below_jit_method_size_limit(inputs, explain):
    code = explain(
        build_mart(inputs.calls, inputs.dictionary, inputs.targets), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_rollup_result_is_unchanged_without_broadcast_joins(spark, inputs, explain):
    broadcast_result = build_hourly_rollup(
        inputs.calls, inputs.dictionary, inputs.targets
    ).toArrow()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in explain(
            build_hourly_rollup(inputs.calls, inputs.dictionary, inputs.targets)
        )
        assert_same_rows(
            build_hourly_rollup(inputs.calls, inputs.dictionary, inputs.targets),
            broadcast_result,
        )


def test_calls_are_partially_deduplicated_before_shuffle(inputs, explain):
    plan = explain(current_calls(inputs.calls).select("talk_time"))
    operators = _extract_plan_operators(plan)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "struct<call_id:bigint,talk_time:int,loaded_at:timestamp_ntz>" in plan


@pytest.fixture
def low_threshold(spark):
    """Lower the auto-broadcast threshold so that only tables with a few rows are broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


@pytest.mark.usefixtures("low_threshold")
def test_volume_reconciliation_scans_calls_twice(inputs, explain):
    assert (
        explain(
            reconcile_volumes(inputs.calls, inputs.dictionary, inputs.targets)
        ).count("call_detail.parquet")
        == 2
    )


@pytest.mark.usefixtures("low_threshold")
def test_merge_prefilters_stored_keys_before_shuffle(inputs, explain):
    plan = explain(
        find_newer_versions(inputs.calls.filter("call_id < 100"), inputs.calls),
        "simple",
    )
    assert re.search(
        r"Exchange hashpartitioning\(call_id.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan,
    )


@pytest.mark.usefixtures("low_threshold")
def test_shared_callers_compares_sketches_in_a_single_block_join(inputs, explain):
    blocked_df = shared_callers(inputs.calls, tenants_per_block=7)
    [join] = re.findall(r"\w+Join .*", explain(blocked_df, "simple"))
    assert "block_a" in join
    assert_same_rows(blocked_df, shared_callers(inputs.calls, tenants_per_block=1000))


@pytest.mark.usefixtures("low_threshold")
def test_scoring_broadcasts_only_low_cardinality_features(spark, warehouse, explain):
    model = CategoricalModel("trial", ("few", "many"), "gaussian", smoothing=1)
    examples = spark.range(3000).select(
        "id", category(F.col("id") % 3).alias("few"), category("id").alias("many")
    )
    model.train(examples, F.col("id") % 3, "id", warehouse)
    joins = re.findall(
        r"(\w+Join) \[(\w+)#", explain(model.score(examples, warehouse), "simple")
    )
    assert sorted(joins) == [("BroadcastHashJoin", "few"), ("SortMergeJoin", "many")]


@pytest.mark.usefixtures("low_threshold")
def test_skewed_joins_read_materialized_tables_instead_of_aggregations(
    spark, inputs, explain
):
    with ScratchSpace(spark) as scratch:
        known_caller_calls = semi_join(
            inputs.calls, inputs.calls, ["from_phone"], scratch
        )
        for joined in (find_duplicate_users(inputs.users), known_caller_calls):
            assert "Join" in explain(joined) and "Aggregate" not in explain(joined)
