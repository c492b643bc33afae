import random

import pytest
from pyspark.sql import functions as F

from ringledger.llm.token_counts import (
    CrossingRule,
    count_field_tokens,
    count_section_tokens,
    split_paragraphs,
)
from ringledger.llm.tokenization import Vocabulary
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)

SECTIONED_DOCUMENTS_SCHEMA = "doc_id long, text string, parts array<struct<name: string, skip: long, length: long>>"


def _brute_force_token_counts(text, parts, rule, vocabulary_name):
    spans, offset = [], 0
    for _, skip, length in parts:
        spans.append(
            (min(offset + skip, len(text)), min(offset + skip + length, len(text)))
        )
        offset += skip + length
    counts = [0] * len(spans)
    crossing = 0
    unassigned = 0
    for token_start, token_end in (
        plain_tokenizer(vocabulary_name).encode(text, add_special_tokens=False).offsets
    ):
        overlaps = {
            n: size
            for n, (start, end) in enumerate(spans)
            if (size := min(end, token_end) - max(start, token_start)) > 0
        }
        if not overlaps:
            unassigned += 1
            continue
        section_by_rule = {
            CrossingRule.FIRST: min(overlaps),
            CrossingRule.LAST: max(overlaps),
        }
        counts[section_by_rule.get(rule, max(overlaps, key=overlaps.get))] += 1
        crossing += max(overlaps.values()) < token_end - token_start
    return [(*span, count) for span, count in zip(spans, counts)], crossing, unassigned


@pytest.mark.parametrize(
    ("rule", "vocabulary_name"),
    [
        *((rule, "byte_bpe_50k.json") for rule in CrossingRule),
        (CrossingRule.LARGEST, "word_bpe_49k.json"),
    ],
)
def test_section_token_counts_match_brute_force(spark, rule, vocabulary_name):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 25) for n in range(30))]
    rows = [
        (
            n,
            text,
            [
                ("part", rng.choice((0, 0, 1, 6)), rng.randint(0, 9))
                for _ in range(rng.randint(0, 25))
            ],
        )
        for n, text in enumerate(texts)
    ]
    vocabulary = Vocabulary(spark, tokenizer_path(vocabulary_name))
    result = count_section_tokens(
        make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows),
        F.col("parts"),
        vocabulary,
        rule,
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        _, text, parts = rows[row.doc_id]
        actual = (
            [tuple(section)[1:] for section in row.sections],
            row.n_crossing,
            row.n_unassigned,
        )
        assert actual == _brute_force_token_counts(
            text or "", parts, rule, vocabulary_name
        )
        assert row.n_tokens == row.n_unassigned + sum(
            section.n_tokens for section in row.sections
        )


def test_paragraphs_cover_all_tokens_of_edge_case_rows(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 60_000)),
        *[(99, "lead\nbody\n\nmore\n")] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    result = count_section_tokens(
        docs, split_paragraphs(F.col("text")), vocabulary
    ).collect()

    assert [(row.doc_id, row.n_tokens) for row in result] == [
        (n, len(reference_token_ids(text))) for n, text in rows
    ]
    assert not any(row.n_unassigned for row in result)
    assert [tuple(section) for section in result[-1].sections] == [
        ("lead", 0, 5, 2),
        ("body", 5, 10, 2),
        ("body", 10, 11, 1),
        ("body", 11, 16, 2),
    ]


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    docs = make_df(
        spark,
        "doc_id long, text string, sections string",
        [(1, "hel", "lo world"), (2, None, "world")],
    )
    result = count_field_tokens(
        docs, ["text", "sections"], vocabulary, separator=""
    ).collect()
    assert [
        ([section.n_tokens for section in row.sections], row.n_crossing)
        for row in result
    ] == [([1, 1], 1), ([0, 1], 0)]


def test_handles_null_sections_and_empty_input(spark, vocabulary):
    rows = [
        (1, "two words", None),
        (2, "two words", [None, (None, -4, None), ("all", None, 2**62)]),
    ]
    result = count_section_tokens(
        make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows), F.col("parts"), vocabulary
    ).collect()
    actual = [
        (row.n_unassigned, [section.n_tokens for section in row.sections])
        for row in result
    ]
    assert actual == [(2, []), (0, [0, 0, 2])]
    assert (
        count_section_tokens(
            make_df(spark, SECTIONED_DOCUMENTS_SCHEMA), F.col("parts"), vocabulary
        ).collect()
        == []
    )
