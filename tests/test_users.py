import csv
import logging
import random
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from ringledger import schemas
from ringledger.session import session_settings
from ringledger.users import ingest, queries, samples, summary
from tests.brute_force import strict_csv_fields
from tests.rows import collect_multiset, collect_by_key, table

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_VERDICTS = {
    "1,2,Ann,30,F,1.5,2020-02-29 23:59:59": "ok",
    '-1,,"A ""B"", C\\",34.0,"",7,': "ok",
    '"9223372036854775807",, ,-2147483648,,,': "ok",
    '1,,"' + '""' * 20_000 + '",,,,': "ok",
    "1,2,Ann,30,F,1.5": "shape",
    "1,2,Ann,30,F,1.5,,": "shape",
    '1,2,"Ann,30,F,1.5,': "shape",
    '1,2,A"n"n,30,F,1.5,': "shape",
    '1,2,"Ann" ,30,F,1.5,': "shape",
    " ": "shape",
    ",2,Ann,x,F,1.5,": "missing",
    '1,2,"",30,F,1.5,': "missing",
    "9223372036854775808,,Ann,,,,": "type",
    "1,,Ann,2147483648,,,": "type",
    "1,,Ann, 30,,,": "type",
    "1,,Ann,+30,,,": "type",
    "1,,Ann,30.00,,,": "type",
    "1,,Ann,٣٠,,,": "type",
    "1,,Ann,,,1e3,": "type",
    "1,,Ann,,,NaN,": "type",
    "1,,Ann,,,5.,": "type",
    "1,,Ann,,,,2021-02-29 00:00:00": "type",
    "1,,Ann,,,,2021-01-01 24:00:00": "type",
    "1,,Ann,,,,2021-01-01 23:59:60": "type",
    "1,,Ann,,,,2021-01-01": "type",
    "1,,Ann,,,,2021-01-01 00:00:00\r": "type",
}


def _make_lines_df(spark, *lines):
    return table(
        spark,
        schemas.USER_CSV_LINES,
        *((line_id, "users.csv", line) for line_id, line in enumerate(lines, 1)),
    )


def test_ingest_classifies_lines_by_first_failed_check(spark, warehouse):
    accepted_table, quarantine_table = ingest.ingest_user_lines(
        _make_lines_df(spark, *EXPECTED_VERDICTS, "", ingest.HEADER), warehouse
    )

    expected_rejects = {
        line: verdict for line, verdict in EXPECTED_VERDICTS.items() if verdict != "ok"
    }
    assert (
        collect_by_key(quarantine_table.read(), "line", "verdict") == expected_rejects
    )
    assert collect_by_key(accepted_table.read(), "line_id", *schemas.USERS.names) == {
        1: (1, 2, "Ann", 30, "F", 1.5, datetime(2020, 2, 29, 23, 59, 59)),
        2: (-1, None, 'A "B", C\\', 34, None, 7.0, None),
        3: (2**63 - 1, None, " ", -(2**31), None, None, None),
        4: (1, None, '"' * 20_000, None, None, None, None),
    }


def test_parsing_matches_reference_parser_on_random_quoting(spark):
    # Generate otherwise valid lines whose name field is a random sequence of quotes, commas and letters.
    rng = random.Random(4)
    names = {"".join(rng.choices('a,""', k=rng.randrange(9))) for _ in range(3000)}
    lines = [f"1,,{name},,,," for name in names]
    expected = {}
    for line in lines:
        fields = strict_csv_fields(line) or []
        expected[line] = (
            ("shape", None)
            if len(fields) != 7
            else ("ok", fields[2]) if fields[2] else ("missing", None)
        )
    assert (
        collect_by_key(
            ingest.parse_user_lines(_make_lines_df(spark, *lines)),
            "line",
            "verdict",
            "name",
        )
        == expected
    )


def test_parsing_matches_csv_module_on_input_data(spark, inputs, data_dir):
    lines = collect_by_key(inputs.user_csv_lines, "line_id", "line")
    parsed_rows = queries.user_csv_ingest(spark, data_dir).collect()
    assert {row.line_id for row in parsed_rows} == {
        line_id for line_id, line in lines.items() if line not in ("", ingest.HEADER)
    }
    assert {row.verdict for row in parsed_rows} == {"ok", "shape", "missing", "type"}

    converters = (float, float, str, float, str, float, datetime.fromisoformat)
    for row in parsed_rows:
        fields = (
            next(csv.reader([lines[row.line_id]])) if row.verdict == "ok" else [""] * 7
        )
        assert list(row[2:]) == [
            convert(text) if text else None
            for convert, text in zip(converters, fields, strict=True)
        ]


def test_upsert_overwrites_all_user_columns_with_last_valid_line(spark, warehouse):
    users_df = table(
        spark,
        schemas.USERS,
        (1, 1, "Ann", 30),
        (2, None, "Bo"),
        (3, 3, "Cy"),
        (4, None, "Di"),
    )
    users_table = warehouse.table("users", schemas.USERS).open(initial=users_df)
    lines_df = _make_lines_df(
        spark,
        "1,1,Old,,,,",
        "1,1,Ann,,,,",
        "1,1,Bad,x,,,",
        "2,,Bo,,,,",
        "4,,Di ,,,,",
        "5,,Ed,,,,",
    )
    accepted_df = ingest.ingest_user_lines(lines_df, warehouse)[0].read()

    actions = collect_by_key(
        ingest.upsert_users(users_table, accepted_df), "id_user", "action"
    )
    assert actions == {
        1: "updated",
        2: "unchanged",
        3: "unchanged",
        4: "updated",
        5: "inserted",
    }
    assert collect_multiset(
        ingest.upsert_users(users_table, accepted_df), "action"
    ) == {("unchanged",): 5}
    assert collect_by_key(users_table.read(), "name", "age") == dict.fromkeys(
        ["Ann", "Bo", "Cy", "Di ", "Ed"]
    )


def test_summary_writes_sorted_csv_and_logs_preview_of_each_stage(
    spark, warehouse, caplog
):
    users_df = table(
        spark,
        schemas.USERS,
        (1, 1, "twice", 20, "01", float("nan")),
        (2, None, 'line\n"feed"', 50, "01", 9.0),
        (3, 9, "NA", None, " ", 1.0),
        (4, 9, "no values", None, "1"),
        (5, 9, "no sex", 40, ""),
    )
    products_df = table(spark, schemas.PRODUCTS, (1, "a"), (1, "b"), (None, "c"))
    with caplog.at_level(logging.INFO, summary.log.name):
        means_df = summary.summarise_via_csv(users_df, products_df, warehouse)

    assert collect_by_key(means_df, "sex", "age", "income") == {
        "01": (30.0, 9.0),
        " ": (None, 1.0),
    }
    csv_text = "".join(
        part_file.read_text()
        for part_file in sorted(Path(warehouse.path("users_by_sex_csv")).glob("*.csv"))
    )
    assert csv_text == "sex,age,income\n ,,1.0\n01,30.0,9.0\n"
    assert caplog.text.count("begins with") == 4


def test_sample_users_have_sequential_ids_and_values_in_range(spark, warehouse):
    users_table = warehouse.table("users", schemas.USERS).open(
        initial=table(spark, schemas.USERS, (41, 1, "Ann"))
    )
    added_pdf = (
        samples.append_sample_users(users_table, 20_000, seed=3).toArrow().to_pandas()
    )

    assert users_table.read().count() == 20_001
    assert sorted(added_pdf.id_user) == list(range(42, 20_042))
    assert added_pdf.notna().all(axis=None)
    assert set(added_pdf.age) == set(range(18, 81)) and set(added_pdf.sex) == {"M", "F"}
    assert added_pdf.id_products.value_counts(
        normalize=True
    ).to_dict() == pytest.approx(dict.fromkeys(range(1, 9), 1 / 8), abs=0.01)
    assert (
        added_pdf.income.between(500, 50_000).all()
        and (added_pdf.income.round(2) == added_pdf.income).all()
    )
    assert added_pdf.name.str.fullmatch(r"\w+ \w+").all()
    assert added_pdf.date_added.between(
        "2009-02-13 23:31:31", "2021-10-18 14:38:11"
    ).all()
    correlations = (
        added_pdf[["id_user", "id_products", "age", "income"]].corr().to_numpy()
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_samples_depend_on_seed_but_not_on_parallelism(spark):
    def collect_sample(seed, parallelism):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return collect_multiset(samples.generate_sample_users(spark, 1, 50, seed))

    assert (
        collect_sample(1, parallelism=1)
        == collect_sample(1, parallelism=7)
        != collect_sample(2, parallelism=1)
    )
    product_names = collect_by_key(
        samples.generate_sample_products(spark, 1), "id_products", "name_product"
    )
    assert product_names == dict(enumerate(samples.PRODUCT_NAMES, 1))
