"""Write web pages to WARC archives and recover valid records from possibly corrupt archives."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm import tasks, warc_records
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.tasks import Batches
from ringledger.llm.warc_records import MAX_RECORD_BYTES, Record, encode_base32
from ringledger.sources import files
from ringledger.sources.workspace import ScratchSpace

SPLIT_BYTES = 128 << 20

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_SPAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "overruns": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class RecoveryResult(NamedTuple):
    """The valid ``records`` recovered from a set of archives and the unreadable byte ranges (``gaps``) between them."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return each archive's ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response record and the rest become revisit records. Only digests are
    grouped; each task then streams its pages into one archive. The paths are also written to
    ``folder/manifest``, which must not already exist.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. Whitespace and control
    characters in URLs are percent-encoded. Null ids sort lowest, and ties on id are broken by URL.
    Duplicate rows produce duplicate records. An empty DataFrame produces no archives. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("id"), tasks.sanitize_utf8("url")
        ).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    digest_groups = captures.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = digest_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = captures.join(
        prepare_lookup_table(originals.drop("copies")), "digest", "left"
    )
    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    deduplicated = joined.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_archive, f"{folder}/archives-{uuid.uuid4().hex}", warc_date, compress
    )
    tasks.map_batches(deduplicated, write_fn, "path string").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.schema("path string").parquet(f"{folder}/manifest")


def _write_archive(folder: str, date: str, compress: bool, batches: Batches) -> Batches:
    captures = tasks.iter_rows(tasks.split_batches(batches, "payload"))
    first = next(captures, None)
    if first is None:
        return
    path = f"{folder}/{tasks.make_attempt_file_name()}.warc{'.gz' if compress else ''}"
    with tasks.create_file(path) as archive:
        for capture in chain([first], captures):
            block = _HTTP_HEADER_TEMPLATE.format(capture["size"]).encode() + (
                capture["payload"] or b""
            )
            archive.write(
                warc_records.serialize_record(_fields(capture, date), block, compress)
            )
    yield pa.record_batch({"path": [path]})


def _format_target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: f"%{ord(match[0]):02X}",
        page["url"] or "about:blank",
    )


def _make_record_id(page: dict, digest: bytes, date: str) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a response written by another task."""
    name = repr((page["id"], page["url"], digest.hex(), date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _fields(capture: dict, date: str) -> dict[str, object]:
    page = capture["page"]
    original = capture["original"]
    digest = capture["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return fields


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder. Use this when there is no manifest."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def recover_archives(
    archives: DataFrame,
    folder: str,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> RecoveryResult:
    """Recover records from the archive at each ``path``. The result is backed by tables written to a new ``folder``.

    Each record's gzip member, version line, header, length and digests are validated. Corruption
    loses only the affected records: each invalid byte range is reported in ``gaps`` with its
    ``path``, ``offset``, ``length`` and ``problem``. Records larger than ``max_record_bytes`` are also
    reported as gaps, so an incorrect length cannot exhaust memory. The limit applies per record, so
    a gzip member may be any size. All records in a corrupt or truncated member are lost.

    Each task reads about ``split_bytes`` of an archive, and the result matches a sequential read.
    If a split starts inside a payload that contains nested records, the previous split overruns
    the boundary. The split start is then moved past that payload and the archive is read again.

    ``payload_digest`` is the unprefixed Base32 SHA-1 and ``payload_bytes`` is the full payload size;
    for revisit records, both come from the headers. Missing fields are null. Null paths are skipped
    and duplicate paths are read once.
    """
    if split_bytes < 1:
        raise ValueError("a split must hold at least one byte")
    spark = archives.sparkSession
    paths = (
        archives.select("path")
        .dropna()
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .distinct()
    )
    split_fn = partial(_split_archives, split_bytes, max_record_bytes)
    read_fn = partial(_read_splits, with_payloads, max_record_bytes)
    completed_spans: list[DataFrame] = []
    with ScratchSpace(spark) as scratch:
        split_starts = scratch.table(
            tasks.map_batches(paths, split_fn, "path string, start long")
        )
        while True:
            spans = _materialize_spans(
                split_starts, read_fn, f"{folder}/reading-{len(completed_spans)}"
            )
            overruns = spans.where("overruns")
            if overruns.isEmpty():
                break
            retry_paths = prepare_lookup_table(overruns.select("path").distinct())
            completed_spans.append(spans.join(retry_paths, "path", "anti"))
            split_starts = scratch.advance(
                split_starts,
                _adjust_split_starts(
                    split_starts.join(retry_paths, "path", "semi"), overruns
                ),
            )
    all_spans = reduce(DataFrame.unionByName, completed_spans, spans)
    return RecoveryResult(
        records=all_spans.where("NOT quarantined").drop(
            "problem", "overruns", "quarantined"
        ),
        gaps=all_spans.where("quarantined").select(
            "path", "offset", "length", "problem"
        ),
    )


def _split_archives(
    split_bytes: int, max_record_bytes: int, batches: Batches
) -> Batches:
    for archive in tasks.iter_rows(batches):
        with tasks.open_file(archive["path"]) as file:
            split_starts = list(
                warc_records.find_split_starts(file, split_bytes, max_record_bytes)
            )
        yield pa.record_batch(
            {
                "path": pa.repeat(archive["path"], len(split_starts)),
                "start": split_starts,
            }
        )


def _materialize_spans(
    split_starts: DataFrame, read_fn: Callable[[Batches], Batches], folder: str
) -> DataFrame:
    """Read from each ``start`` to the next in its archive, with as many tasks as splits, and save the spans as Parquet."""
    splits = split_starts.withColumn(
        "stop", F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    )
    spans = tasks.map_batches(
        splits.repartition(max(split_starts.count(), 1)),
        read_fn,
        from_arrow_schema(_SPAN_SCHEMA).toDDL(),
    )
    spans = spans.withColumn("quarantined", F.col("problem").isNotNull())
    spans.write.parquet(folder)
    return split_starts.sparkSession.read.schema(spans.schema).parquet(folder)


def _adjust_split_starts(split_starts: DataFrame, overruns: DataFrame) -> DataFrame:
    """Return the split starts, moving any that fall inside an overrunning span to the end of that span."""
    intervals = split_starts.withColumn("reach", F.col("start")).union(
        overruns.selectExpr("path", "offset", "offset + length")
    )
    running_max_end = F.max("reach").over(
        Window.partitionBy("path").orderBy("start", "reach")
    )
    return intervals.select("path", running_max_end.alias("start")).distinct()


def _read_splits(
    with_payloads: bool, max_record_bytes: int, batches: Batches
) -> Batches:
    def iter_spans() -> Iterator[dict]:
        for split in tasks.iter_rows(batches):
            path = split.pop("path")
            with tasks.open_file(path) as file:
                for offset, length, record, problem in warc_records.recover_records(
                    file, max_record_bytes, **split
                ):
                    span_fields = (
                        _record_to_row(record, with_payloads)
                        if record
                        else {"problem": problem}
                    )
                    is_overrun = (
                        split["stop"] is not None and offset + length > split["stop"]
                    )
                    yield {
                        "path": path,
                        "offset": offset,
                        "length": length,
                        "overruns": is_overrun,
                        **span_fields,
                    }

    for rows in tasks.batch_items(
        iter_spans(), lambda row: len(row.get("payload") or b"")
    ):
        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)


def _parse_page_id(text: str | None) -> int | None:
    is_int64 = (
        text is not None
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(record.http_head)
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        size = length_match and int(length_match[1])
        digest = digest.upper() if algorithm == "sha1" else None
        payload = None
    else:
        size = len(record.payload)
        digest = encode_base32(hashlib.sha1(record.payload).digest())
        payload = record.payload
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }
