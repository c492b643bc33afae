import io
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

from ringledger.llm.framing import CorruptRecordError, encode_frame, read_frame
from ringledger.llm.token_records import TokenRecords, write_token_records
from tests.llm import samples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)

ROWS = [
    *((50 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n * 37 % 101 + 100, generate_text(n, 30)) for n in range(40)),
    (-5, generate_text(99, 60_000)),
    *[(7, "repeated row")] * 3,
    (7, "same id"),
    (None, "no id"),
]


def test_frame_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    assert struct.unpack("<QI3sI", encode_frame(b"abc")) == (
        3,
        masked_crc(struct.pack("<Q", 3)),
        b"abc",
        masked_crc(b"abc"),
    )


def test_detects_every_bit_flip_and_truncation():
    # The corruption is synthetic.
    valid_frame = encode_frame(b"payload")
    flipped_frames = [
        (int.from_bytes(valid_frame) ^ 1 << bit).to_bytes(len(valid_frame))
        for bit in range(8 * len(valid_frame))
    ]
    assert read_frame(io.BytesIO(valid_frame)) == b"payload"
    for corrupt_frame in (
        *flipped_frames,
        *(valid_frame[:end] for end in range(len(valid_frame))),
    ):
        with pytest.raises(CorruptRecordError):
            read_frame(io.BytesIO(corrupt_frame))


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_in_stored_and_shuffled_order(
    spark, vocabulary, tmp_path
):
    docs = with_clashing_columns(samples.make_df(spark, DOCUMENTS_SCHEMA, ROWS))
    records = write_token_records(docs, str(tmp_path / "with space"), vocabulary)
    stored = sorted(records.read().collect(), key=lambda row: row.start)

    assert records.manifest.count() > 1
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (n, *reference_token_ids(text), 0) for n, text in ROWS
    )
    assert [row.doc_id for row in stored] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]
    for row in stored:
        assert (row.n_tokens, row.ids_crc32) == (
            len(row.ids),
            zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids)),
        )

    shuffled = records.read_shuffled(seed=1).collect()
    assert shuffled != stored == sorted(shuffled, key=lambda row: row.start)
    assert (
        shuffled
        == records.read_shuffled(seed=1).collect()
        != records.read_shuffled(seed=2).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_are_distributed_across_shards(spark, vocabulary, tmp_path):
    docs = spark.range(0, 800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'repeated row' AS text"
    )
    records = write_token_records(docs, str(tmp_path), vocabulary)
    tokens_per_record = len(reference_token_ids("repeated row")) + 1
    assert max(shard.n_records for shard in records.manifest.collect()) <= 300
    assert sorted(row.start for row in records.read().collect()) == list(
        range(0, 800 * tokens_per_record, tokens_per_record)
    )


def test_reads_only_manifest_shards_and_fails_on_corruption(
    spark, vocabulary, tmp_path
):
    docs = samples.make_df(spark, DOCUMENTS_SCHEMA, [(1, "some text")])
    write_token_records(docs, str(tmp_path), vocabulary, end_id=70_000)
    [shard] = Path(tmp_path).rglob("*.records")
    shard.with_stem("left-by-a-lost-executor").write_bytes(shard.read_bytes()[:9])
    [record] = TokenRecords(spark, str(tmp_path)).read().collect()
    assert record.ids == [*reference_token_ids("some text"), 70_000]

    with pytest.raises(FileExistsError):
        write_token_records(docs, str(tmp_path), vocabulary)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecordError"):
        TokenRecords(spark, str(tmp_path)).read().collect()


def test_empty_input_produces_empty_store(spark, vocabulary, tmp_path):
    records = write_token_records(
        samples.make_df(spark, DOCUMENTS_SCHEMA), str(tmp_path), vocabulary
    )
    assert records.read().collect() == records.read_shuffled(seed=0).collect() == []
