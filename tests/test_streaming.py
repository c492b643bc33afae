"""Test streaming jobs with out-of-order input, a restart after every batch, and a replayed batch."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from ringledger.audit.health import find_overdue_runs
from ringledger.mart.metrics import build_mart
from ringledger.rules import DEFAULT_RULES
from ringledger.schemas import BOOLEAN, LONG, TEXT, TIME, columns
from ringledger.sources import workspace
from ringledger.sources.tables import ParquetTable
from ringledger.streaming import aggregates, callbacks, first_contact, ingest, sessions
from ringledger.streaming.runtime import StreamJob, read_landing_stream
from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import (
    NOON,
    OUTBOUND,
    after_noon,
    collect_multiset,
    list_data_files,
    collect_by_key,
    table,
)


def _fail_before_commit(job: StreamJob) -> None:
    """Write a micro-batch, then fail the job before Spark commits that batch to the checkpoint."""

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        StreamJob(job.changes, job.table, apply_then_fail).catch_up()


@pytest.fixture
def feed(spark, warehouse):
    def run_batches(build_job, *batches):
        landing_path = warehouse.path("landing")
        for batch_df in batches:
            batch_df.write.parquet(landing_path, "append")
            job = build_job(
                read_landing_stream(spark, landing_path, batch_df.schema), warehouse
            )
            if batch_df is batches[-1]:
                _fail_before_commit(job)
            job.catch_up()
        assert len(
            list(Path(f"{job.table.path}__progress/commits").glob("[0-9]*"))
        ) == len(batches)
        return job.table.read()

    return run_batches


def test_ingest_deduplicates_across_batches_and_keeps_corrections(spark, feed):
    original = {"call_id": 1, "loaded_at": NOON}
    correction = {"call_id": 1, "loaded_at": after_noon(days=30)}
    weeks_late = {"call_id": 2, "loaded_at": after_noon(days=-60)}
    batches = (
        rows.calls(spark, original),
        rows.calls(spark, original, correction, weeks_late),
    )
    ingested_df = feed(ingest.call_ingest, batches[0].union(batches[0]), batches[1])
    assert collect_multiset(ingested_df, "call_id", "loaded_at") == Counter(
        [(1, NOON), (1, after_noon(days=30)), (2, after_noon(days=-60))]
    )


def test_live_mart_aggregates_late_records_by_event_hour(spark, feed):
    dimensions = (rows.dictionary(spark), rows.targets(spark))
    early_df = rows.calls(
        spark,
        {},
        {"start_time": after_noon(hours=1)},
        {"start_time": after_noon(days=90)},
        {"start_time": None},
    )
    late_df = rows.calls(
        spark,
        {"disposition": "ABANDONED_QUEUE"},
        {"start_time": None},
        {"media_type": "CHAT"},
    )
    mart_df = feed(
        lambda calls_df, warehouse: aggregates.build_live_mart_job(
            calls_df, *dimensions, warehouse
        ),
        early_df,
        late_df,
    )
    assert_same_rows(mart_df, build_mart(early_df.union(late_df), *dimensions))


def test_late_lost_call_triggers_alerts_only_in_its_windows(spark, feed):
    lost_call = {
        "disposition": "ABANDONED_QUEUE",
        "tenant_name": None,
        "queue_time": None,
    }
    windows_df = feed(
        aggregates.queue_alerts,
        rows.calls(
            spark,
            lost_call,
            lost_call,
            lost_call | {"start_time": None},
            lost_call | OUTBOUND,
        ),
        rows.calls(
            spark, lost_call | {"start_time": after_noon(minutes=45), "queue_time": 9}
        ),
    )
    assert collect_by_key(
        windows_df, "window_start", "lost", "longest_queue", "alert"
    ) == {
        **{
            after_noon(minutes=minutes): (2, None, False) for minutes in (-45, -30, -15)
        },
        NOON: (3, 9, True),
        **{after_noon(minutes=minutes): (1, 9, False) for minutes in (15, 30, 45)},
    }


def test_late_contact_updates_fcr_result_of_previous_contact(spark, feed):
    def make_contact(call_id, hours):
        return {
            "call_id": call_id,
            "start_time": after_noon(hours=hours),
            "from_phone": None,
        }

    fcr_df = feed(
        first_contact.first_contact_verdicts,
        rows.legacy_calls(
            spark,
            make_contact(1, 0),
            make_contact(3, 48),
            make_contact(4, 72),
            make_contact(5, 97),
            make_contact(1, 0),
        ),
        rows.legacy_calls(
            spark,
            make_contact(2, 24),
            make_contact(1, 0),
            make_contact(6, 24) | {"custom1": None},
        ),
    )
    assert collect_by_key(fcr_df, "call_id", "flag_fcr", "repeat_call_id") == {
        1: (0, 2),
        2: (0, 3),
        3: (0, 4),
        4: (1, None),
        5: (1, None),
    }


def test_late_call_merges_two_sessions_across_midnight(spark, feed):
    def make_call(minutes, **overrides):
        return {"start_time": after_noon(hours=12, minutes=minutes), **overrides}

    sessions_df = feed(
        sessions.operator_sessions,
        rows.calls(
            spark,
            make_call(-30),
            make_call(30),
            make_call(60.5),
            make_call(0, callee_login_id="op.2"),
        ),
        rows.calls(
            spark, make_call(0, talk_time=None), make_call(0, callee_login_id=None)
        ),
    )
    assert collect_multiset(sessions_df.drop("last_batch", "filed_at")) == Counter(
        [
            (
                "op.1",
                datetime(2024, 1, 10, 23, 30),
                datetime(2024, 1, 11, 0, 30),
                3,
                120,
            ),
            (
                "op.1",
                datetime(2024, 1, 11, 1, 0, 30),
                datetime(2024, 1, 11, 1, 0, 30),
                1,
                60,
            ),
            ("op.2", datetime(2024, 1, 11), datetime(2024, 1, 11), 1, 60),
        ]
    )


def test_callbacks_match_regardless_of_arrival_order(spark, feed):
    def make_request(call_id, interaction_id):
        return {
            "call_id": call_id,
            "global_interaction_id": interaction_id,
            "disposition": "CALLBACK_REQUESTED",
        }

    def make_attempt(call_id, interaction_id, **offset):
        return {
            "call_id": call_id,
            "global_interaction_id": interaction_id,
            "start_time": after_noon(**offset),
            **OUTBOUND,
        }

    matches_df = feed(
        lambda calls_df, warehouse: callbacks.build_callback_match_job(
            calls_df, calls_df, warehouse
        ),
        rows.calls(
            spark,
            make_request(1, "a"),
            make_attempt(2, "a", hours=1),
            make_attempt(3, "b", hours=24),
            make_attempt(4, "b"),
        ),
        rows.calls(
            spark,
            make_request(5, "b"),
            make_request(1, "a"),
            make_attempt(6, "a", hours=2),
            make_attempt(7, "a", hours=24, seconds=1),
        ),
    )
    assert collect_multiset(matches_df, "request_id", "attempt_id") == Counter(
        [(1, 2), (1, 6), (5, 3)]
    )


def test_run_log_handles_out_of_order_events(spark, feed):
    run_log_df = feed(
        aggregates.run_watch,
        rows.events(
            spark,
            {
                "seq": 2,
                "process_key": "slow",
                "status": 3,
                "event_time": after_noon(minutes=51),
            },
            {"seq": 4, "process_key": "open"},
            {"seq": 5, "process_key": "young", "event_time": after_noon(minutes=10)},
            {"seq": 6, "process_key": "never started", "status": 2},
        ),
        rows.events(
            spark,
            {"seq": 1, "process_key": "slow", "event_time": NOON},
            {"seq": 3, "process_key": "open", "event_time": after_noon(days=-40)},
        ),
    )
    start_times = collect_by_key(run_log_df, "process_key", "date_start")
    assert start_times == {
        "slow": NOON,
        "open": after_noon(days=-40),
        "young": after_noon(minutes=10),
    }
    assert collect_by_key(
        find_overdue_runs(run_log_df, after_noon(minutes=60)), "process_key", "verdict"
    ) == {"slow": "slow", "open": "open"}


def _run_catch_up(build_job, batch_df, warehouse, landing_dir="landing"):
    batch_df.write.parquet(warehouse.path(landing_dir), "append")
    return build_job(
        read_landing_stream(
            warehouse.spark, warehouse.path(landing_dir), batch_df.schema
        ),
        warehouse,
    ).catch_up()


def test_new_checkpoint_skips_no_batch_and_extends_multi_day_session(
    spark, warehouse, monkeypatch
):
    multi_day_df = rows.calls(
        spark, *({"start_time": after_noon(minutes=30 * n)} for n in range(300))
    )
    _run_catch_up(sessions.operator_sessions, multi_day_df, warehouse)
    monkeypatch.setattr(StreamJob, "progress_folder", warehouse.path("new_progress"))
    next_call_df = rows.calls(spark, {"start_time": after_noon(minutes=30 * 300)})
    sessions_table = _run_catch_up(
        sessions.operator_sessions, next_call_df, warehouse, "new_landing"
    )
    assert collect_multiset(
        sessions_table.read(), "first_start", "last_start", "records"
    ) == {(NOON, after_noon(minutes=30 * 300), 301): 1}


@pytest.mark.parametrize(
    "define",
    [sessions.operator_sessions, aggregates.queue_alerts, aggregates.run_watch],
)
def test_small_batch_with_very_old_row_does_not_scan_or_rewrite_unrelated_partitions(
    spark, warehouse, monkeypatch, define
):
    def make_batch(*timestamps):
        if define is aggregates.run_watch:
            return rows.events(
                spark,
                *({"event_time": ts, "process_key": str(ts)} for ts in timestamps),
            )
        return rows.calls(spark, *({"start_time": ts} for ts in timestamps))

    sink_table = _run_catch_up(
        define, make_batch(NOON, after_noon(days=5), after_noon(days=10)), warehouse
    )
    unrelated_files = list_data_files(sink_table.path) - list_data_files(
        f"{sink_table.path}/day=2024-01-15"
    )
    scanned_paths = set()
    original_scan = ParquetTable._scan
    monkeypatch.setattr(
        ParquetTable,
        "_scan",
        lambda self, *paths: scanned_paths.update(paths) or original_scan(self, *paths),
    )
    _run_catch_up(
        define, make_batch(datetime(1970, 1, 1, 12), after_noon(days=5)), warehouse
    )

    assert {path for path in scanned_paths if path.startswith(sink_table.path)} == {
        f"{sink_table.path}/day=2024-01-15"
    }
    assert len(
        {file.parent for file in unrelated_files}
    ) == 2 and unrelated_files <= list_data_files(sink_table.path)


def test_batches_clean_up_temp_files(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    call_df = rows.calls(spark, {})
    landing_path = warehouse.path("landing")
    for _ in range(3):
        call_df.write.parquet(landing_path, "append")
    stream_df = read_landing_stream(
        spark, landing_path, call_df.schema, files_per_batch=1
    )
    sessions_table = sessions.operator_sessions(stream_df, warehouse).catch_up()

    assert collect_multiset(sessions_table.read(), "records") == {(3,): 1}
    assert list_data_files(tmp_path) == list_data_files(
        sessions_table.path
    ) | list_data_files(landing_path)


def test_find_new_matches_skips_previously_matched_pairs(spark):
    schema = columns(
        global_interaction_id=TEXT,
        call_id=LONG,
        start_time=TIME,
        is_request=BOOLEAN,
        is_new=BOOLEAN,
    )
    legs_df = table(
        spark,
        schema,
        *(("same", n, after_noon(minutes=n), n < 3, n % 2 == 0) for n in (1, 2, 3, 4)),
    )
    with workspace.ScratchSpace(spark) as scratch:
        matches = collect_multiset(
            callbacks.find_new_matches(legs_df, DEFAULT_RULES, scratch),
            "request_id",
            "attempt_id",
        )
    assert matches == Counter([(1, 4), (2, 3), (2, 4)])
