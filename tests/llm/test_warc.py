"""Tests for WARC writing and recovery. All archive corruption here is synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringledger.llm import warc
from ringledger.llm.warc_records import (
    serialize_record,
    recover_records,
    find_split_starts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset

PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "compress", [True, False], ids=["gzip", "plain"]
)


def _make_record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-10T12:00:00Z",
    }
    return serialize_record(
        fields,
        generate_text(record_id, 12).encode() if block is None else block,
        compress,
    )


def _summarise_segments(content: bytes, **options) -> list:
    """Assert that the segments cover the file contiguously, then return each record's ID or gap's error."""
    segments = list(recover_records(pa.BufferReader(content), **options))
    assert [segment.offset for segment in segments] + [len(content)] == [
        0,
        *accumulate(segment.length for segment in segments),
    ]
    return [
        segment.problem or int(segment.record.fields["warc-record-id"])
        for segment in segments
    ]


@PARAMETRIZE_COMPRESSION
def test_corruption_never_drops_adjacent_records_or_returns_wrong_payload(compress):
    first, middle, last = (_make_record(record_id, compress) for record_id in (1, 2, 3))
    for pos in range(len(middle)):
        for corrupted in (
            middle[:pos] + bytes([middle[pos] ^ 0x11]) + middle[pos + 1 :],
            middle[:pos],
            middle[pos + 1 :],
        ):
            segments = list(recover_records(pa.BufferReader(first + corrupted + last)))
            payloads = [
                segment.record.payload.decode()
                for segment in segments
                if segment.record
            ]
            assert sum(segment.length for segment in segments) == len(
                first + corrupted + last
            )
            assert payloads in (
                [generate_text(n, 12) for n in (1, 3)],
                [generate_text(n, 12) for n in (1, 2, 3)],
            )
            assert segments[-1].record.fields["warc-record-id"] == "3"


def test_gap_reports_its_first_error():
    gzipped = _make_record(1, True)
    plain = _make_record(2, False, b"block")
    assert _summarise_segments(b"") == []
    assert _summarise_segments(
        b"junk \x1f\x8b\x08 WARC/1.1\r\n" * 2000 + gzipped + plain
    ) == ["no version line", 1, 2]
    assert _summarise_segments(gzipped + gzipped[:-3]) == [1, "gzip member cut short"]
    assert _summarise_segments(plain.replace(b"block", b"black") + gzipped) == [
        "block digest differs",
        1,
    ]
    assert _summarise_segments(
        plain.replace(b"Length: 5", b"Length: 99999999") + plain
    ) == ["block does not end at its length", 2]
    assert _summarise_segments(plain.replace(b"WARC-Type", b"WARC-Tape") + plain) == [
        "mandatory field missing or malformed",
        2,
    ]
    assert _summarise_segments(
        _make_record(3, True, bytes(9000)) + plain, max_record_bytes=1000
    ) == ["record too large", 2]


def test_records_nested_in_valid_payload_are_not_parsed():
    assert _summarise_segments(
        _make_record(1, False, _make_record(2, False) + _make_record(3, True))
    ) == [1]


def test_reads_all_records_in_shared_gzip_member():
    segments = recover_records(
        pa.BufferReader(
            gzip.compress(_make_record(1, False) + b"junk" + _make_record(2, False))
        )
    )
    assert [
        segment.problem or segment.record.fields["warc-record-id"]
        for segment in segments
    ] == ["1", "no version line", "2"]


def test_size_limit_applies_per_record_within_gzip_member(spark, tmp_path):
    raw_records = (
        _make_record(record_id, False, bytes(9000) if record_id == 7 else None)
        for record_id in range(20)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    archives = warc.list_archives(spark, str(tmp_path))
    records, gaps = warc.recover_archives(
        archives, str(tmp_path / "contents"), max_record_bytes=1000, split_bytes=300
    )
    assert collect_multiset(records, "record_id") == Counter(
        (str(record_id),) for record_id in range(20) if record_id != 7
    )
    assert collect_multiset(gaps, "problem") == Counter([("record too large",)])


def test_large_gzip_member_matches_uncompressed_read_with_bounded_memory():
    def read_digests(content):
        segments = recover_records(pa.BufferReader(content), max_record_bytes=4 << 20)
        return [
            segment.problem or hashlib.sha1(segment.record.payload).digest()
            for segment in segments
        ]

    records = [
        _make_record(
            n, False, random.Random(n).randbytes(2 << 20 if n == 9 else 100_000)
        )
        for n in range(480)
    ]
    records[5] = records[5].replace(b"Length: 100000", b"Length: 40000000")
    records[300] = records[300][:-999]
    plain = b"".join(records)
    trailing_record = _make_record(480, True)
    compressed = gzip.compress(plain, 1) + trailing_record
    tracemalloc.start()
    try:
        actual = read_digests(compressed)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == read_digests(plain + trailing_record) and len(actual) == 481
    assert peak_bytes < len(plain) / 3


@PARAMETRIZE_COMPRESSION
@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    texts = (*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n", generate_text(1, 300_000))
    rows = [(n, f"http://a.test/{n}", text) for n, text in enumerate(texts)]
    rows += [(20, None, "copy"), (None, "http://b.test/", "copy")]
    rows += [(22, "http://c.test/\r\nWARC-Type: x", "copy")] * 2
    archives = warc.write_archives(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)),
        str(tmp_path),
        compress=compress,
    )
    records, gaps = warc.recover_archives(archives, str(tmp_path / "contents"))

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        original_page_id = {0: 1, 20: 22, None: 22}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("revisit", original_page_id, None)
            if original_page_id
            else ("response", None, payload)
        )
        return page_id, len(payload), digest, *record

    actual = collect_multiset(
        records,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        actual == Counter(build_expected_row(*row) for row in rows) and gaps.isEmpty()
    )
    by_id = {row.record_id: row for row in records.drop("payload").collect()}
    assert all(
        by_id[row.refers_to_record].page_id == row.refers_to
        for row in by_id.values()
        if row.refers_to
    )
    assert {row.url for row in by_id.values()} >= {
        "about:blank",
        "http://c.test/%0D%0AWARC-Type:%20x",
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
    )
    archives = warc.write_archives(pages, str(tmp_path), min_revisit_bytes=2)
    records, _ = warc.recover_archives(archives, str(tmp_path / "contents"))
    assert collect_multiset(records, "page_id", "refers_to") == Counter(
        [(1, 2), (2, None), (3, None), (4, None)]
    )


def test_reports_gaps_in_input_archives(spark, tmp_path):
    first, second, third = (_make_record(record_id, True) for record_id in (1, 2, 3))
    (tmp_path / "damaged.warc.gz").write_bytes(first + second[:-9] + third)
    (tmp_path / "sound.warc").write_bytes(_make_record(4, False))
    records, gaps = warc.recover_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "contents")
    )
    assert collect_multiset(records, "record_id") == Counter([("1",), ("3",), ("4",)])
    [gap] = gaps.collect()
    assert (gap.path, gap.offset, gap.length) == (
        f"file:{tmp_path}/damaged.warc.gz",
        len(first),
        len(second) - 9,
    )


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize("split_bytes", [1, 97, 700, 20_000])
def test_split_reads_of_corrupt_archive_match_full_read(compress, split_bytes):
    records = [_make_record(record_id, compress) for record_id in range(12)]
    content = b"".join(
        (
            b"junk",
            *records[:4],
            records[4][:-9],
            *records[5:9],
            bytes(30_000),
            *records[9:],
            b"WARC/",
        )
    )
    file = pa.BufferReader(content)
    bounds = list(pairwise([*find_split_starts(file, split_bytes), None]))
    assert len(bounds) > 1
    assert [
        segment
        for start, stop in bounds
        for segment in recover_records(file, start=start, stop=stop)
    ] == list(recover_records(file))


def test_split_starting_inside_payload_yields_no_spurious_records(spark, tmp_path):
    nested_records = b"".join(_make_record(100 + n, n % 2 == 0) for n in range(8))
    contents = {
        "nested.warc": b"".join(
            (
                _make_record(1, False, nested_records),
                b"junk",
                _make_record(2, True),
                _make_record(3, False, nested_records),
            )
        ),
        "flat.warc.gz": b"".join(
            _make_record(record_id, True) for record_id in range(10, 16)
        ),
        "empty.warc": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    archives = make_df(
        spark,
        "path string",
        [(None,), *((f"file:{tmp_path}/{name}",) for name in [*contents] * 2)],
    )
    records, gaps = warc.recover_archives(
        archives, str(tmp_path / "contents"), split_bytes=600
    )

    assert sorted(int(row.record_id) for row in records.collect()) == [
        1,
        2,
        3,
        *range(10, 16),
    ]
    assert collect_multiset(gaps, "offset", "length") == Counter(
        [(len(_make_record(1, False, nested_records)), len(b"junk"))]
    )
    assert (
        records.filter("path LIKE '%flat%'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives = warc.write_archives(make_df(spark, PAGES_SCHEMA), str(tmp_path))
    assert all(
        df.isEmpty()
        for df in (
            archives,
            *warc.recover_archives(archives, str(tmp_path / "contents")),
        )
    )
