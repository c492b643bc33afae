from collections import Counter
from datetime import datetime

from ringledger import schemas
from ringledger.audit import health, registry
from tests import rows
from tests.rows import NOON, after_noon, collect_multiset, collect_by_key, table


def test_job_is_stale_only_when_source_table_is_strictly_newer(spark):
    tables = table(
        spark,
        schemas.TABLES_INFO,
        (1, "calls", 7, NOON),
        (2, "users", None, NOON),
        (3, "never", 1),
    )
    scripts = table(
        spark,
        schemas.SCRIPTS_INFO,
        (1, "behind", None, after_noon(seconds=-1)),
        (2, "level", None, NOON),
    )
    links = table(
        spark,
        schemas.SCRIPT_LINKS,
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 3),
        (5, 2, 1),
        (6, None, 1),
    )

    expected = Counter([(1, "behind", "calls", 7), (1, "behind", "users", None)])
    assert (
        collect_multiset(registry.find_stale_jobs(tables, scripts, links)) == expected
    )
    assert collect_multiset(
        registry.find_stale_jobs(tables, scripts, links, table="calls"), "table_name"
    ) == {("calls",): 1}
    assert registry.find_stale_jobs(tables, scripts, links, script="level").isEmpty()


def test_new_script_ids_are_assigned_once_in_code_point_order(spark):
    scripts = table(spark, schemas.SCRIPTS_INFO, (10, "known"), (3, None))
    deployed = table(
        spark,
        schemas.JOB_CONFIGS,
        ("known",),
        ("я", "b"),
        ("я", "a"),
        ("я",),
        ("Known",),
        (None, "c"),
    )
    new_scripts = registry.build_new_script_rows(scripts, deployed)

    epoch = datetime(1970, 1, 1)
    assert collect_multiset(new_scripts) == Counter(
        [(11, "Known", None, epoch), (12, "я", "a", epoch)]
    )
    assert registry.build_new_script_rows(
        scripts.union(new_scripts), deployed
    ).isEmpty()


def test_unfinished_run_resets_failure_streak(spark):
    end_statuses = [2, 2, None, 2, 2, 2, 3, 2]
    events = [
        {"process_key": f"run {n}", "status": status}
        for n, end in enumerate(end_statuses)
        for status in (1, end)
    ]
    reliability = health.compute_job_reliability(
        rows.events(spark, *events), table(spark, schemas.SCRIPTS_INFO)
    )
    assert collect_multiset(
        reliability, "runs", "failed", "mean_seconds", "longest_failure_streak"
    ) == {(8, 6, 60.0, 3): 1}


def test_error_signatures_mask_quoted_names_and_numbers_in_first_line(spark):
    # The error messages are synthetic.
    messages = (
        "Lock on 'mart_1' by 77\n'rest",
        "Lock on 'x' by 5",
        "can't 'read' 1",
        "",
        None,
    )
    events = rows.events(
        spark, *({"status": 2, "exception_text": message} for message in messages)
    )
    signatures = collect_by_key(
        health.aggregate_error_signatures(events), "signature", "failures"
    )
    assert signatures == {"Lock on ? by #": 2, "can?read' #": 1, "": 1, None: 1}


def test_reports_each_type_of_run_anomaly(spark):
    start = {"status": 1}
    end = {"status": 3}
    backdated = {"event_time": after_noon(days=-2)}

    def make_write_event(table_name, status):
        return {"type_log": "table", "table_name": table_name, "status": status}

    runs = {
        "sound": [
            start,
            make_write_event("a", 1),
            make_write_event("a", 3),
            make_write_event("a", 1),
            make_write_event("a", 2),
            end,
        ],
        "still running": [
            start | backdated,
            make_write_event("a", 1) | {"event_time": after_noon(hours=4, minutes=10)},
        ],
        "no_start": [end],
        "several_starts": [start, start, end],
        "no_end": [start | backdated],
        "no_end,write_left_open": [
            start | backdated,
            make_write_event("a", 1) | {"event_time": None},
        ],
        "several_endings": [start, {"status": 2}, end],
        "ends_before_start": [start, end | backdated],
        "repeated_event": [
            start | backdated | {"seq": 0},
            start | backdated | {"seq": 0},
            end,
        ],
        "write_not_started": [start, make_write_event("a", 3), end],
        "write_left_open,write_ended_again": [
            start,
            make_write_event("a", 1),
            make_write_event("b", 1),
            make_write_event("b", 2),
            make_write_event("b", 3),
            end,
        ],
    }
    events = rows.events(
        spark,
        *(
            event | {"process_key": key}
            for key, run_events in runs.items()
            for event in run_events
        ),
    )
    actual = collect_by_key(
        health.find_irregular_runs(events, as_of=after_noon(hours=5)),
        "process_key",
        "findings",
    )
    assert actual == {key: key for key in runs if "_" in key}
