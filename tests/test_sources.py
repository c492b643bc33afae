from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringledger.functions.time import format_day_index, parse_day_index
from ringledger.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from ringledger.session import session_settings
from ringledger.sources import changes, files
from ringledger.sources.csv_files import (
    read_csv_with_inferred_schema,
    read_csv,
    write_csv,
)
from ringledger.sources.inputs import Inputs
from ringledger.sources.tables import ParquetTable, TimePartitionedTable
from tests.faults import killed_after
from tests.rows import (
    NOON,
    after_noon,
    collect_multiset,
    list_data_files,
    day,
    collect_by_key,
    table,
)

NOTES_SCHEMA = columns(id=LONG, at=TIME, text=TEXT)
DAY = day(2024, 1, 10)

# Synthetic strings that CSV dialects often mishandle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    '"',
    '""',
    '"quoted"',
    'say "hi", \\"then\\',
    "  padded  ",
    "line\nfeed",
    "\n",
    "carriage\r\nreturn\r",
    "\ttab",
    "#hash",
    "NULL",
    "\\N",
    "007",
    "Ёжик 📞",
    "x" * 100_000,
)
# Falls in New York's daylight saving time gap.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)


@pytest.fixture
def notes(spark, warehouse) -> TimePartitionedTable:
    notes_table = warehouse.partitioned("notes", NOTES_SCHEMA, "at").open()
    return notes_table.append(
        table(
            spark,
            NOTES_SCHEMA,
            (1, NOON, "a"),
            (2, after_noon(days=1), "b"),
            (3, None, "c"),
        )
    )


def test_partitioned_input_has_only_declared_columns(spark, tmp_path):
    table(spark, NOTES_SCHEMA, (1,)).write.parquet(
        str(tmp_path / "notes.parquet" / "delivery=7")
    )
    assert (
        Inputs(spark, str(tmp_path)).read("notes", NOTES_SCHEMA).schema == NOTES_SCHEMA
    )


def test_new_table_is_empty_and_appends_by_column_name(spark, warehouse):
    notes_table = warehouse.table("notes", NOTES_SCHEMA).open()
    assert notes_table.read().schema == NOTES_SCHEMA and notes_table.read().isEmpty()

    notes_table.append(
        table(spark, columns(text=INT, extra=INT, id=TEXT, at=TIME), (7, 0, "08", NOON))
    )
    assert collect_multiset(
        notes_table.open(initial=table(spark, NOTES_SCHEMA, (9,))).read()
    ) == {(8, NOON, "7"): 1}


def test_append_does_not_commit_temp_files_from_interrupted_append(spark, warehouse):
    notes_table = warehouse.table("notes", NOTES_SCHEMA).open()
    table(spark, NOTES_SCHEMA, (1,)).write.parquet(
        f"{notes_table.path}/_temporary/0/task_20240110_0001_m_000000"
    )
    assert collect_multiset(
        notes_table.append(table(spark, NOTES_SCHEMA, (1,))).read(), "id"
    ) == {(1,): 1}


def test_registered_table_can_be_queried_by_name(spark, warehouse, notes):
    name = warehouse.register("reporting", notes)
    try:
        notes.append(table(spark, NOTES_SCHEMA, (4, after_noon(days=9))))
        assert warehouse.register("reporting", notes) == name == "reporting.notes"
        assert collect_multiset(
            spark.sql(f"SELECT id FROM {name} WHERE day > DATE'{NOON.date()}'")
        ) == {(2,): 1, (4,): 1}
    finally:
        spark.sql("DROP DATABASE reporting CASCADE")
    assert notes.read().count() == 4


def test_read_returns_only_requested_partitions(notes):
    assert notes.partitions() == {DAY, DAY + 1, None}
    assert set(
        collect_by_key(notes.read({DAY, None, day(2030, 1, 1)}), "id", "text")
    ) == {1, 3}
    assert notes.read(set()).collect() == []


def test_replace_partitions_clears_partitions_without_new_rows(spark, notes):
    untouched_files = list_data_files(f"{notes.path}/day=2024-01-11")
    notes.replace_partitions(
        table(spark, NOTES_SCHEMA, (4, after_noon(days=5), "d")), {DAY, None}
    )

    assert collect_by_key(notes.read(), "id", "text") == {2: "b", 4: "d"}
    assert untouched_files <= list_data_files(notes.path)


def test_upsert_matches_null_keys(spark, notes):
    notes.upsert(
        table(spark, NOTES_SCHEMA, (3, None, "changed"), (5, NOON, "new")), ["id", "at"]
    )
    assert collect_by_key(notes.read(), "id", "text") == {
        1: "a",
        2: "b",
        3: "changed",
        5: "new",
    }


def test_failed_rewrite_leaves_table_unchanged(notes):
    files_before = list_data_files(notes.path)
    with pytest.raises(Exception, match="made to fail"):
        notes.rewrite(notes.read().withColumn("text", F.raise_error("made to fail")))
    assert list_data_files(notes.open().path) == files_before


def test_merge_writes_rows_once_and_appends_to_insert_only_partitions(
    spark, notes, monkeypatch
):
    written_files = []
    original_write = ParquetTable._write

    def spy_write(self, df, path, *args, **kwargs):
        original_write(self, df, path, *args, **kwargs)
        written_files.extend(file.relative_to(path) for file in list_data_files(path))

    monkeypatch.setattr(ParquetTable, "_write", spy_write)
    files_before = list_data_files(notes.path)
    insert_only_files = list_data_files(f"{notes.path}/day=2024-01-11")
    added_df = table(
        spark, NOTES_SCHEMA, (1, after_noon(days=1), "moved"), (4, NOON, "d")
    )
    notes.merge(added_df, table(spark, NOTES_SCHEMA, (1, NOON)), ["id"])

    assert collect_by_key(notes.read(), "id", "text") == {
        1: "moved",
        2: "b",
        3: "c",
        4: "d",
    }
    assert sorted(written_files) == sorted(
        file.relative_to(notes.path)
        for file in list_data_files(notes.path) - files_before
    )
    assert insert_only_files <= list_data_files(notes.path)


def test_job_deletes_only_versions_it_published(spark, warehouse, notes):
    original_file_names = {
        file.name for file in list_data_files(f"{notes.path}/day=2024-01-10")
    }
    reopened_table = warehouse.partitioned("notes", NOTES_SCHEMA, "at").open()
    for text in "xyz":
        reopened_table.upsert(table(spark, NOTES_SCHEMA, (1, NOON, text)), ["id"])
    assert {
        file.name for file in list_data_files(f"{warehouse.root}/{changes.REPLACED}")
    } == original_file_names
    assert not list(Path(warehouse.root, changes.STAGED).iterdir())


def test_day_index_format_matches_spark_for_any_year(spark):
    day_indexes = [
        -800_000,
        -719_529,
        -719_528,
        -719_163,
        -719_162,
        -1,
        0,
        59,
        11_016,
        2_932_896,
        2_932_897,
        40_000_000,
    ]
    formatted_rows = spark.sql(
        f"SELECT string(date_from_unix_date(col)) FROM explode(array{tuple(day_indexes)})"
    ).collect()
    assert [format_day_index(index) for index in day_indexes] == [
        row[0] for row in formatted_rows
    ]
    assert [parse_day_index(row[0]) for row in formatted_rows] == day_indexes


@pytest.mark.parametrize(
    ("kind", "renames"),
    [
        (ParquetTable, 1),
        (ParquetTable, 2),
        *((TimePartitionedTable, count) for count in range(1, 6)),
    ],
)
def test_open_completes_rewrite_interrupted_during_file_swap(
    spark, warehouse, monkeypatch, kind, renames
):
    notes_table = (
        warehouse.table("notes", NOTES_SCHEMA)
        if kind is ParquetTable
        else warehouse.partitioned("notes", NOTES_SCHEMA, "at")
    )
    notes_table.append(
        table(spark, NOTES_SCHEMA, (1, NOON, "a"), (2, after_noon(days=1), "b"))
    )

    with killed_after(monkeypatch, files, "rename", renames):
        notes_table.rewrite(notes_table.read().withColumn("text", F.upper("text")))
    assert collect_by_key(notes_table.open().read(), "id", "text") == {1: "A", 2: "B"}

    notes_table.append(table(spark, NOTES_SCHEMA, (3, NOON, "c")))
    assert notes_table.open().read().count() == 3


@pytest.fixture
def export(warehouse) -> str:
    return warehouse.path("export")


@pytest.mark.parametrize("name", ["", "..", "../inputs", "a/b"])
def test_table_name_rejects_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.mart(name)


def test_csv_round_trip_preserves_edge_case_text_and_timestamps(spark, export):
    schema = columns(first=TEXT, at=TIME, last=TEXT)
    expected_rows = [(text, DST_GAP_TIMESTAMP, text) for text in EDGE_CASE_TEXTS] + [
        (None, None, None)
    ] * 2
    write_csv(table(spark, schema, ("earlier export",)), export)
    write_csv(table(spark, schema, *expected_rows), export, mode="overwrite")
    assert collect_multiset(read_csv(spark, export, schema)) == Counter(expected_rows)


def test_schema_inference_preserves_declared_text_columns(spark, export):
    schema = columns(code=TEXT, count=INT, share=DOUBLE, at=TIME)
    write_csv(table(spark, schema, ("007", 7, 0.1 + 0.2, DST_GAP_TIMESTAMP)), export)
    inferred_df = read_csv_with_inferred_schema(spark, export, text_columns=["code"])
    assert inferred_df.schema == schema
    assert collect_multiset(inferred_df) == {
        ("007", 7, 0.1 + 0.2, DST_GAP_TIMESTAMP): 1
    }


def test_read_csv_rejects_mismatched_header(spark, export):
    write_csv(table(spark, columns(a=TEXT, b=TEXT), ("1", "2")), export)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, export, columns(b=TEXT, a=TEXT)).collect()


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.ringledger.probe": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("spark.ringledger.probe", None) is None
