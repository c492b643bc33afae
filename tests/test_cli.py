import json

import pytest

from ringledger import catalog, cli, schemas
from ringledger.mart.edits import get_edited_dimensions
from ringledger.mart.metrics import build_mart
from ringledger.plans.archive import CallStore
from ringledger.sources.csv_files import read_csv_with_inferred_schema
from ringledger.sources.inputs import Inputs
from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import NOON, after_noon, collect_multiset

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}(" in listing for name in catalog.get_all_queries())


def test_timestamps_with_offset_are_converted_to_utc():
    assert (
        cli.utc_time("2024-01-10T15:00+03:00")
        == cli.utc_time("2024-01-10 12:00")
        == NOON
    )


def test_run_accepts_typed_parameters_and_does_not_overwrite_output(
    spark, data_dir, tmp_path, capsys
):
    scope_path = tmp_path / "scope.json"
    scope_path.write_text(
        json.dumps(
            {
                "first_day": "2021-12-01",
                "last_day": "2021-12-31",
                "allowed_clients": ["Tazmuro"],
            }
        )
    )
    command = [
        "run",
        "legacy_rollup",
        "--data",
        data_dir,
        "--set",
        f"scope={scope_path}",
        "--csv",
        str(tmp_path / "out"),
    ]
    cli.main(command)

    assert set(
        collect_multiset(
            read_csv_with_inferred_schema(spark, str(tmp_path / "out")),
            "client",
            "month_name",
        )
    ) == {("Tazmuro", "ДЕКАБРЬ")}
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    assert "PATH_ALREADY_EXISTS" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_query"], "there is no query"),
        (["mart_drift", "--set", "colour=red"], "has no parameter colour"),
        (["mart_drift", "--set", "cutoff=soon"], "cannot use 'soon' for cutoff"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err


def test_merge_upserts_ingested_records_into_current_calls(spark, warehouse):
    landing_dir = warehouse.path("landing")
    rows.calls(
        spark, {"call_id": 1}, {"call_id": 1, "loaded_at": NOON}, {"call_id": 2}
    ).write.parquet(landing_dir)
    cli.main(
        ["stream", "ingest", "--landing", landing_dir, "--warehouse", warehouse.root]
    )
    cli.main(["merge", warehouse.path("landed_calls"), "--warehouse", warehouse.root])
    assert collect_multiset(
        warehouse.table("current_calls", schemas.CALLS).read(), "call_id"
    ) == {(1,): 1, (2,): 1}


def test_closed_months_can_be_archived(spark, warehouse):
    store = CallStore(warehouse)
    store.live.append(rows.calls(spark, {}, {"start_time": after_noon(days=-10)}))
    cli.main(
        ["archive", "--warehouse", warehouse.root, "--first-live-month", "2024-01"]
    )
    assert collect_multiset(store.read(), "store", "call_id") == {
        ("live", 1): 1,
        ("archive", 2): 1,
    }


def test_refresh_applies_edits_and_registered_mart_is_queryable(
    spark, tiny_dir, warehouse
):
    path_args = ["--data", tiny_dir, "--warehouse", warehouse.root]
    cli.main(["refresh", *path_args, "--as-of", "2022-01-30T18:00", "--apply-edits"])
    cli.main(
        ["register", "--warehouse", warehouse.root, "--namespace", "from_the_shell"]
    )

    inputs = Inputs(spark, tiny_dir)
    expected = build_mart(inputs.calls, *get_edited_dimensions(inputs)).filter(
        "date(dt_d) >= DATE'2022-01-24'"
    )
    try:
        assert_same_rows(
            spark.table("from_the_shell.mart_call_detail").drop("day"), expected
        )
    finally:
        spark.sql("DROP DATABASE from_the_shell CASCADE")
