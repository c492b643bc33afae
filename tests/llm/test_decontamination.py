import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringledger.llm import queries
from ringledger.llm.containment import ContainmentRule, ContainmentIndex
from ringledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_documents,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the old town of Brelvika in early spring?"


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _brute_force_overlaps(texts, items, threshold: float = 0.8) -> set:
    shingles_by_item = {
        item_idx: shingles
        for item_idx, shingles in enumerate(map(_shingles, items))
        if shingles
    }
    overlaps = (
        (text_idx, item_idx, len(shingles & text_shingles) / len(shingles))
        for text_idx, text_shingles in enumerate(map(_shingles, texts))
        for item_idx, shingles in shingles_by_item.items()
    )
    return {overlap for overlap in overlaps if overlap[2] >= threshold}


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_containment_search_matches_brute_force(threshold):
    rng = random.Random(8)
    items = [
        generate_text(1000 + n, size)
        for n, size in enumerate([4, 5, 6, 9, 14, 20, 21, 37, 70, 150, 600] * 3)
    ]
    items += ["la " * 50, "", None]
    texts = list(EDGE_CASE_TEXTS)
    for n, item in enumerate(items[:-2]):
        words = item.split()
        midpoint = len(words) // 2
        edited_words = [word if rng.random() > 0.04 else "other" for word in words]
        texts += [
            f"{generate_text(n, rng.choice((0, 3, 2000)))} “{item.upper()}” {generate_text(n, 40)}",
            " ".join(
                (*words[midpoint:], generate_text(n, 500), *words[: midpoint + 4])
            ),
            " ".join(edited_words),
            " ".join(words[:midpoint]),
        ]
    texts.append(f"{generate_text(1, 100_000)} {items[4]} {generate_text(2, 100_000)}")

    index = ContainmentIndex(pa.array(items), ContainmentRule(threshold=threshold))
    expected = _brute_force_overlaps(texts, items, threshold)
    assert len(expected) > 60 and sorted(index.search(pa.array(texts))) == sorted(
        expected
    )


def test_flags_only_contaminated_documents_in_sample_data(spark, data_dir):
    docs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    leak_counts = Counter(
        docs["doc_id"][idx]
        for idx, _, _ in _brute_force_overlaps(docs["text"], items["text"])
    )
    actual = collect_multiset(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated", "n_items"
    )
    assert leak_counts and actual == Counter(
        (n, n in leak_counts, leak_counts[n]) for n in docs["doc_id"]
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "same id, other text, yes"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*clean_rows, *[(20, f"Q: {QUESTION}")] * 2, (None, QUESTION)],
        )
    )
    items = [
        *[(2, QUESTION)] * 2,
        (1, QUESTION.lower()),
        (3, None),
        (4, "yes"),
        (None, "never seen in any text"),
    ]
    benchmark = with_clashing_columns(make_df(spark, BENCHMARK_SCHEMA, items))

    assert collect_multiset(flag_documents(docs, benchmark)) == Counter(
        [
            *((n, False, 0, None, 0.0) for n, _ in clean_rows),
            *((n, True, 2, 1, 1.0) for n in (20, 20, None)),
        ]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_searches_all_benchmark_blocks(spark):
    items = [(n, generate_text(n, 10 + n)) for n in range(12)]
    leaks = find_contamination(
        make_df(spark, DOCUMENTS_SCHEMA, items),
        make_df(spark, BENCHMARK_SCHEMA, items),
        block_bytes=3000,
    )
    assert collect_multiset(leaks, "doc_id", "item_id") == Counter(
        (n, n) for n, _ in items
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_documents(
            make_df(spark, DOCUMENTS_SCHEMA),
            make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_df(spark, DOCUMENTS_SCHEMA, [(1, QUESTION)]),
            make_df(spark, BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
