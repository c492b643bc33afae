"""On-disk storage for token ids, as checksummed records with an index for random access.

A folder contains ``manifest``, a Parquet table with one row per shard, and two files per shard:

* ``<name>.records``: one record (see :mod:`~ringledger.llm.framing`) per document. Its payload is
  the ``doc_id`` (int64), a not-null flag for it (one byte), the bytes per token id (one byte) and the ids.
* ``<name>.index``: each record's byte offset, length in bytes and token offset within the shard,
  as three little-endian int64 values.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.framing import CorruptRecordError, encode_frame, read_frame
from ringledger.llm.prefix_sums import with_exclusive_prefix_sum
from ringledger.llm.tasks import Batches
from ringledger.llm.tokenization import ENCODING_CHUNK_BYTES, Encoder, Vocabulary
from ringledger.sources import files

INDEX_ENTRY = struct.Struct("<qqq")

_DOCUMENT_HEADER = struct.Struct("<q?B")
_SHARD_SCHEMA = "shard long, name string, n_records long, n_tokens long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_INDEX_ENTRY_SCHEMA = "name string, offset long, length long, start long"
_ENTRIES_PER_BATCH = 1 << 16

Record = tuple[int | None, int, np.ndarray]


def write_token_records(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int = 0
) -> TokenRecords:
    """Tokenize each row's full ``text``, append ``end_id``, and write the token ids sorted by ``doc_id``.

    Each shard is a ``doc_id`` range that one task encodes and writes as a stream. A heavily duplicated
    row can span several shards. ``folder`` must not already contain a manifest; the manifest is
    committed only after every shard is complete.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last. All rows are
    written, including duplicates; rows with the same ``doc_id`` are ordered by text hash. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token records")
    run_dir = f"shards-{uuid.uuid4().hex}"

    def write_shard(batches: Batches) -> Batches:
        payloads = _encode_payloads(batches, vocabulary.encoder(), end_id)
        first = next(payloads, None)
        if first is None:
            return
        name = f"{run_dir}/{tasks.make_attempt_file_name()}"
        n_records, n_tokens = _write_shard_files(
            f"{folder}/{name}", chain([first], payloads)
        )
        row = {
            "shard": TaskContext.get().partitionId(),
            "name": name,
            "n_records": n_records,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long"), tasks.sanitize_utf8("text"))
    # Salt with the source partition id so identical rows can be split across ranges. It is stable across task retries.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    shards = tasks.map_batches(
        partitioned.drop("origin").sortWithinPartitions(*sort_keys),
        write_shard,
        _SHARD_SCHEMA,
    )
    with_exclusive_prefix_sum(shards, [], ["shard"], "n_tokens", "start").write.parquet(
        f"{folder}/manifest"
    )
    return TokenRecords(spark, folder)


def _encode_payloads(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[bytes, int]]:
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    end_id_bytes = np.array([end_id], id_dtype).tobytes()
    for batch in tasks.split_batches(batches, "text", ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = ids.astype(id_dtype)
        offsets = offsets.tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            header = _DOCUMENT_HEADER.pack(
                doc_id or 0, doc_id is not None, id_dtype.itemsize
            )
            yield b"".join(
                (header, ids[start:stop].tobytes(), end_id_bytes)
            ), stop - start + 1


def _write_shard_files(
    path: str, payloads: Iterable[tuple[bytes, int]]
) -> tuple[int, int]:
    n_records = n_tokens = offset = 0
    with tasks.create_file(f"{path}.records") as records_file, tasks.create_file(
        f"{path}.index"
    ) as index_file:
        for payload, token_count in payloads:
            n_bytes = records_file.write(encode_frame(payload))
            index_file.write(INDEX_ENTRY.pack(offset, n_bytes, n_tokens))
            n_records, n_tokens, offset = (
                n_records + 1,
                n_tokens + token_count,
                offset + n_bytes,
            )
    return n_records, n_tokens


def parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Parse a record payload into its ``doc_id`` and token ids."""
    doc_id, has_doc_id, bytes_per_id = _DOCUMENT_HEADER.unpack_from(payload)
    return doc_id if has_doc_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_DOCUMENT_HEADER.size
    )


class TokenRecords:
    """Reader for a folder written by :func:`write_token_records`.

    :meth:`read` and :meth:`read_shuffled` verify every checksum and fail on corrupt data. They return
    ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, ``ids_crc32`` (over
    the ids as little-endian 32-bit integers) and, unless ``with_ids`` is false, ``ids``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
            f"{self.folder}/manifest"
        )

    def read(self, with_ids: bool = True) -> DataFrame:
        """Read all records with one sequential scan per shard."""
        return _read_as_dataframe(
            self._shard_per_task(), partial(_scan, self.folder), with_ids
        )

    def index(self) -> DataFrame:
        """Read each record's shard ``name``, byte ``offset`` and ``length``, and ``start`` using only index files."""
        return tasks.map_batches(
            self._shard_per_task(),
            partial(_read_index_entries, self.folder),
            _INDEX_ENTRY_SCHEMA,
        )

    def read_shuffled(self, seed: int, with_ids: bool = True) -> DataFrame:
        """Read each record once, in an order determined by ``seed``. Spark sorts only the index; tasks then seek."""
        shuffled_index = self.index().orderBy(F.xxhash64(F.lit(seed), "start"), "start")
        return _read_as_dataframe(
            shuffled_index, partial(_read_indexed_records, self.folder), with_ids
        )

    def _shard_per_task(self) -> DataFrame:
        max_shard_id = self.manifest.agg(F.max("shard")).first()[0] or 0
        return self.manifest.repartitionById(
            max_shard_id + 1, F.col("shard").cast("int")
        )


def _scan(folder: str, shards: Batches) -> Iterator[Record]:
    for shard in tasks.iter_rows(shards):
        start = shard["start"]
        with tasks.open_file(f"{folder}/{shard['name']}.records") as file:
            stream = pa.BufferedInputStream(file, tasks.CHUNK_BYTES)
            for _ in range(shard["n_records"]):
                doc_id, ids = parse_payload(read_frame(stream))
                yield doc_id, start, ids
                start += len(ids)


def _read_index_entries(folder: str, shards: Batches) -> Batches:
    for shard in tasks.iter_rows(shards):
        with tasks.open_file(f"{folder}/{shard['name']}.index") as file:
            if file.size() != shard["n_records"] * INDEX_ENTRY.size:
                raise CorruptRecordError(
                    f"the index of {shard['name']} does not match the manifest"
                )
            while block := file.read(_ENTRIES_PER_BATCH * INDEX_ENTRY.size):
                offset, length, token_offset = (
                    np.frombuffer(block, "<i8").reshape(-1, 3).T
                )
                name, start = (
                    pa.repeat(shard["name"], len(offset)),
                    token_offset + shard["start"],
                )
                yield pa.record_batch(
                    {"name": name, "offset": offset, "length": length, "start": start}
                )


def _read_indexed_records(folder: str, entries: Batches) -> Iterator[Record]:
    for name, shard_entries in groupby(tasks.iter_rows(entries), itemgetter("name")):
        with tasks.open_file(f"{folder}/{name}.records") as file:
            for entry in shard_entries:
                reader = pa.BufferReader(file.read_at(entry["length"], entry["offset"]))
                doc_id, ids = parse_payload(read_frame(reader))
                yield doc_id, entry["start"], ids


def _to_batch(records: list[Record], with_ids: bool) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*records)
    int32_ids = [token_ids.astype("<i4") for token_ids in ids]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "start": starts,
        "n_tokens": list(map(len, int32_ids)),
        "ids_crc32": list(map(zlib.crc32, int32_ids)),
    }
    return pa.record_batch(
        columns
        | ({"ids": pa.array(int32_ids, pa.list_(pa.int32()))} if with_ids else {})
    )


def _read_as_dataframe(
    df: DataFrame, read_records: Callable[[Batches], Iterator[Record]], with_ids: bool
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for records in tasks.batch_items(
            read_records(batches), lambda record: record[2].nbytes
        ):
            yield _to_batch(records, with_ids)

    return tasks.map_batches(
        df, read_partition, _RECORD_SCHEMA + (", ids array<int>" if with_ids else "")
    )
