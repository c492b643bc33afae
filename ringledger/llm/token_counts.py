"""Token counts per document field or section.

Encoding sections separately gives counts that do not sum to the document total, because tokens can
span section boundaries. Instead, each document is encoded once, token character spans are joined to
section intervals, and a rule assigns each boundary-crossing token to at most one section.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.tasks import Batches
from ringledger.llm.tokenization import ENCODING_CHUNK_BYTES, Encoder, Vocabulary

_SECTIONS_TYPE = "array<struct<name: string, skip: long, length: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)

Spans = tuple[np.ndarray, np.ndarray]


class CrossingRule(Enum):
    """Strategy for assigning a boundary-crossing token to one of the sections it overlaps."""

    FIRST = "the earliest"
    LAST = "the latest"
    LARGEST = "the one with most of its characters; of equals, the earliest"


def _make_section(name: Column, skip: Column, text: Column) -> Column:
    return F.struct(
        name.alias("name"), skip.alias("skip"), F.length(text).alias("length")
    )


def split_paragraphs(text: Column) -> Column:
    """Split ``text`` into one section per line, newline included. The first is named ``lead``, the rest ``body``."""

    def to_section(line: Column, index: Column) -> Column:
        return _make_section(
            F.when(index == 0, "lead").otherwise("body"), F.lit(0), line
        )

    return F.transform(F.split(text, r"(?<=\n)(?!\z)"), to_section)


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n",
    rule: CrossingRule = CrossingRule.LARGEST,
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and count tokens per field with :func:`count_section_tokens`.

    Null fields are treated as empty. Separators are not part of any field.
    """
    texts = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections = [
        _make_section(F.lit(field), F.lit(len(separator) if index else 0), text)
        for index, (field, text) in enumerate(zip(fields, texts))
    ]
    input_df = docs.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*sections).alias("sections"),
    )
    return count_section_tokens(input_df, F.col("sections"), vocabulary, rule)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: CrossingRule = CrossingRule.LARGEST,
) -> DataFrame:
    """Tokenize each ``text`` as a whole and count the tokens per section, without a shuffle.

    ``sections`` is an array of ``(name, skip, length)`` in text order: a section starts ``skip``
    code points after the previous one ends. Returns one row per input row, with:

    * ``doc_id`` and ``n_tokens``, the token count of the whole text;
    * ``sections``: each with ``name``, ``start``, ``end`` (half-open, in code points) and ``n_tokens``;
    * ``n_crossing``: tokens that only partly overlap a section and were assigned by ``rule``;
    * ``n_unassigned``: tokens that overlap no section. This plus the section counts equals ``n_tokens``.

    Null text and null sections are treated as empty. A null or negative skip or length is treated as
    0, and sections are clipped to the end of the text. Null ids and duplicate rows are preserved.
    Other columns are ignored.
    """

    def count_tokens(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in tasks.split_batches(batches, "text", ENCODING_CHUNK_BYTES):
            yield _count_batch_tokens(batch, encoder, rule)

    input_df = docs.select(
        "doc_id",
        tasks.sanitize_utf8("text"),
        sections.cast(_SECTIONS_TYPE).alias("sections"),
    )
    return tasks.map_batches(
        input_df,
        count_tokens,
        f"{tasks.columns_to_ddl(input_df, 'doc_id')}, {_COUNTS_SCHEMA}",
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: CrossingRule
) -> pa.RecordBatch:
    """Count tokens per section, using offsets into the concatenated texts so one interval join covers the batch."""
    token_starts, token_ends, token_offsets = encoder.spans(batch["text"])
    text_offsets = np.append(
        0, np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy())
    )
    sections_per_text = pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
    section_offsets = np.append(0, np.cumsum(sections_per_text))
    text_idx = np.repeat(np.arange(len(batch)), sections_per_text)

    names, skips, lengths = batch["sections"].flatten().flatten()
    skips, lengths = (
        np.clip(values.fill_null(0).to_numpy(), 0, text_offsets[-1])
        for values in (skips, lengths)
    )
    cumulative_ends = np.append(0, np.cumsum(skips + lengths))
    ends = cumulative_ends[1:] - cumulative_ends[section_offsets[text_idx]]
    text_starts = text_offsets[text_idx]
    text_lengths = np.diff(text_offsets)[text_idx]
    starts = np.minimum(ends - lengths, text_lengths)
    ends = np.minimum(ends, text_lengths)

    n_inside, n_crossing = allocate_tokens(
        (token_starts, token_ends), (text_starts + starts, text_starts + ends), rule
    )
    sections = pa.StructArray.from_arrays(
        [names, starts, ends, n_inside + n_crossing],
        ["name", "start", "end", "n_tokens"],
    )

    def sum_per_text(counts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(counts))[section_offsets])

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_crossing": sum_per_text(n_crossing),
            "n_unassigned": np.diff(token_offsets)
            - sum_per_text(n_inside + n_crossing),
            "sections": pa.ListArray.from_arrays(
                section_offsets.astype(np.int32), sections
            ),
        }
    )


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: CrossingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-section counts of fully contained tokens and of crossing tokens assigned by ``rule``.

    Both inputs are sorted, so the tokens overlapping a section form a contiguous range found by binary
    search. Only tokens at either end of that range can cross a boundary, so only those are joined to sections.
    """
    (token_starts, token_ends), (starts, ends) = tokens, sections
    overlap_start = np.searchsorted(token_ends, starts, side="right")
    overlap_stop = np.where(
        ends > starts, np.searchsorted(token_starts, ends, side="left"), overlap_start
    )
    inside_start = np.clip(
        np.searchsorted(token_starts, starts, side="left"), overlap_start, overlap_stop
    )
    inside_stop = np.clip(
        np.searchsorted(token_ends, ends, side="right"), inside_start, overlap_stop
    )

    leading = tasks.expand_ranges(overlap_start, inside_start)
    trailing = tasks.expand_ranges(inside_stop, overlap_stop)
    section_idx, token_idx = map(np.concatenate, zip(leading, trailing))
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    sort_key = {
        CrossingRule.FIRST: section_idx,
        CrossingRule.LAST: -section_idx,
        CrossingRule.LARGEST: -overlap,
    }[rule]
    sort_order = np.lexsort((section_idx, sort_key, token_idx))
    best_pairs = sort_order[np.unique(token_idx[sort_order], return_index=True)[1]]
    return inside_stop - inside_start, np.bincount(
        section_idx[best_pairs], minlength=len(starts)
    )
