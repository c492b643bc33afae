from itertools import combinations

import pytest

from ringledger.callers import identity, queries, repeats, sketches, subjects
from ringledger.schemas import TEXT, columns
from ringledger.sqlspec import StatementRegistry
from tests import rows
from tests.brute_force import connected_components
from tests.comparison import connect_duckdb
from tests.rows import after_noon, collect_multiset, collect_by_key, table


@pytest.fixture(scope="module")
def ask(rough_dir):
    conn = connect_duckdb(rough_dir)
    directed_calls_sql = StatementRegistry()["directed_calls"]
    conn.execute(
        f"CREATE TABLE inbound AS FROM ({directed_calls_sql}) WHERE call_type = 'in' AND from_phone IS NOT NULL"
    )
    return lambda sql: conn.sql(sql).fetchall()


def _make_high_cardinality_calls(spark, num_rows, tenant_expr, phone_expr):
    """Build calls with more distinct callers than the sketches can count exactly."""
    return spark.range(num_rows, numPartitions=6).selectExpr(
        "'EXTERNAL' AS caller_phone_type",
        "'INTERNAL' AS callee_phone_type",
        f"string({tenant_expr}) AS tenant_name",
        f"string({phone_expr}) AS from_phone",
    )


def test_approx_unique_callers_are_within_tolerance_at_every_grain(
    spark, rough_dir, ask
):
    exact_counts = ask("""
        SELECT tenant_name, grain, period, count(DISTINCT from_phone) FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([start_time_msk::DATE, date_trunc('month', start_time_msk)::DATE, NULL]) AS period
            FROM inbound WHERE start_time IS NOT NULL) GROUP BY ALL""")
    actual = {
        row[:3]: row.callers
        for row in queries.approx_unique_callers(spark, rough_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_detects_frequent_callers_in_long_tail_distribution(spark):
    phone_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 999 = 1 THEN 'often' WHEN id % 2100 = 2 THEN 'seldom' END"
    calls = _make_high_cardinality_calls(
        spark, 600_000, "'t'", f"coalesce({phone_expr}, string(id))"
    )
    actual = collect_by_key(
        sketches.estimate_frequent_callers(calls), "from_phone", "records"
    )
    assert actual == pytest.approx({"": 200_000, "often": 601}, abs=600_000 * 0.0005)
    assert sketches.estimate_frequent_callers(calls.limit(0)).collect() == []


def test_shared_callers_are_exact_for_small_tenants(spark, rough_dir, ask):
    tenant_phones = ask(
        "SELECT tenant_name, list(from_phone) FROM inbound WHERE tenant_name IS NOT NULL GROUP BY ALL"
    )
    callers = {tenant: set(phones) for tenant, phones in tenant_phones}
    expected = {
        (a, b, len(callers[a] | callers[b]), len(callers[a] & callers[b]))
        for a, b in combinations(sorted(callers), 2)
    }
    assert sorted(
        map(tuple, queries.approx_shared_callers(spark, rough_dir).collect())
    ) == sorted(expected)


def test_shared_callers_are_within_tolerance_for_large_tenants(spark):
    calls = _make_high_cardinality_calls(
        spark, 800_000, "id % 2", "id DIV 2 + id % 2 * 100000"
    )
    [pair] = sketches.shared_callers(calls).collect()
    assert pair.either_callers == pytest.approx(500_000, rel=0.05)
    assert pair.shared_callers == pytest.approx(300_000, abs=5_000)


def test_identity_groups_match_connected_components(spark, rough_dir, ask):
    interactions = ask(
        """
        SELECT list(DISTINCT from_phone) FROM (
            FROM inbound WHERE from_phone NOT IN ('', 'anonymous')
            QUALIFY count(DISTINCT global_interaction_id) OVER (PARTITION BY from_phone) <= 50)
        GROUP BY global_interaction_id, if(global_interaction_id IS NULL, from_phone, '')"""
    )
    groups = [
        (group, min(group), len(group))
        for group in connected_components(addresses for (addresses,) in interactions)
    ]
    expected = {
        address: (group_id, size)
        for group, group_id, size in groups
        for address in group
    }
    assert (
        collect_by_key(
            queries.caller_identity_groups(spark, rough_dir),
            "address",
            "group_id",
            "group_size",
        )
        == expected
    )


def test_shared_line_does_not_link_identities(spark):
    edges = [
        ("a", "1"),
        ("desk", "1"),
        ("b", "2"),
        ("desk", "2"),
        ("desk", "3"),
        ("b", "4"),
        ("c", "4"),
        ("d", None),
    ]
    calls = rows.calls(
        spark,
        *({"from_phone": phone, "global_interaction_id": key} for phone, key in edges),
    )
    groups = identity.build_identity_groups(calls, shared_line_interactions=2)
    assert collect_by_key(groups, "address", "group_id") == {
        "a": "a",
        "b": "b",
        "c": "b",
        "d": "d",
    }


def test_groups_subject_variants_but_keeps_similar_topics_separate(spark):
    # The subjects, misspellings and notes are synthetic.
    topics = {
        "Invoice: status": 60,
        "Invoice: change": 40,
        "Платёж: вопрос": 40,
        "Card: lost": 30,
        "Cart: lost": 20,
    }
    long_note = (
        "caller rambles " * 2000 + "and at last asks for the status of an invoce"
    )
    expected = {
        " INVOICE -  status": ("Invoice: status", "variant"),
        "Status, invoice": ("Invoice: status", "variant"),
        "Inovice: statuss": ("Invoice: status", "variant"),
        "плтеж вопрос": ("Платёж: вопрос", "variant"),
        long_note: ("Invoice: status", "mention"),
        "Invoice": ("Invoice", "canonical"),
        "📞": ("📞", "canonical"),
        "": ("", "canonical"),
    }
    subject_rows = [
        (subject,)
        for subject, count in (topics | dict.fromkeys(expected, 1)).items()
        for _ in range(count)
    ]
    grouped = subjects.group_subjects(
        table(spark, columns(custom1=TEXT), *subject_rows, (None,))
    )
    assert collect_by_key(
        grouped, "subject", "subject_group", "relation"
    ) == expected | {t: (t, "canonical") for t in topics}


def test_groups_labelled_paraphrases_and_rejects_false_matches(spark):
    # The subjects and their ground-truth topics are synthetic.
    areas = ("Refund", "Online account", "Заявка")
    issues = ("status", "cancel", "вопрос", "how to")
    topics = [f"{area}: {issue}" for area in areas for issue in issues]
    labelled = {
        "Refunds: cancellation": "Refund: cancel",
        "wants both refunds cancelled": "Refund: cancel",
        "statuses of online accounts": "Online account: status",
        "Account: status": "Online account: status",
        "есть вопросы по заявке": "Заявка: вопрос",
        "how to cancel": None,
        "Online account": None,
        "Online account: closure": None,
        "Parcel: status": None,
        "call me, call me later": None,
        "later later call me": None,
    }
    grouped = subjects.group_subjects(
        table(spark, columns(custom1=TEXT), *zip([*topics * 10, *labelled]))
    )
    expected = {
        subject: topic or subject
        for subject, topic in (labelled | dict.fromkeys(topics)).items()
    }
    assert collect_by_key(grouped, "subject", "subject_group") == expected


@pytest.mark.parametrize("unrelated", [100, 5_000, 100_000])
def test_note_matches_its_topic_regardless_of_unrelated_row_count(spark, unrelated):
    related = table(
        spark,
        columns(custom1=TEXT),
        *[("Refund: status",)] * 20,
        ("asks about refund status",),
    )
    grouped = subjects.group_subjects(
        related.union(spark.range(unrelated).selectExpr("'Other ' || id % 7"))
    )
    assert (
        collect_by_key(grouped, "subject", "subject_group")["asks about refund status"]
        == "Refund: status"
    )


def test_rare_spellings_in_input_data_map_to_common_subjects(spark, data_dir):
    grouped = queries.subject_grouping(spark, data_dir).collect()
    common_subjects = {row.subject for row in grouped if row.records >= 50}
    rare_variants = [
        row
        for row in grouped
        if row.records < 50 and (":" in row.subject or " - " in row.subject)
    ]

    assert all(
        row.subject_group == row.subject
        for row in grouped
        if row.subject in common_subjects
    )
    assert len(rare_variants) > 100
    assert all(row.subject_group in common_subjects for row in rare_variants)


def test_each_broader_match_level_finds_more_repeat_calls(spark):
    contacts = [
        ("phone", "Bill"),
        ("phone", "Bill"),
        ("phone", "bill"),
        ("chat", "Bill"),
        ("gateway", "Bill"),
    ]
    call_rows = [
        {"from_phone": address, "custom1": subject, "start_time": after_noon(hours=n)}
        for n, (address, subject) in enumerate(contacts)
    ]
    second_leg = call_rows[3] | {"global_interaction_id": "g4"}
    identities = table(
        spark, columns(address=TEXT, group_id=TEXT), ("phone", "chat"), ("chat", "chat")
    )
    topics = table(
        spark,
        columns(subject=TEXT, subject_group=TEXT),
        ("Bill", "Bill"),
        ("bill", "Bill"),
    )
    result_df = repeats.count_missed_repeats(
        rows.calls(spark, *call_rows, second_leg), identities, topics
    )
    assert collect_multiset(result_df.drop("tenant_name", "report_month")) == {
        (4, 1, 2, 3): 1
    }
