"""Read and write ``.warc.zst`` archives, streaming records within Spark tasks."""

import re
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from funnelworks.llm.warc_format import (
    InvalidWarcError,
    WarcRecord,
    build_dictionary_frame,
    format_record,
    payload_digest,
    read_records,
)
from funnelworks.llm.workers import BATCH_BYTES, map_batches
from funnelworks.operators.joins import find_hot_buckets, lookup_join
from funnelworks.operators.relational import aggregate, with_columns, project
from funnelworks.scratch import Scratch
from funnelworks.storage import Location

ARCHIVE_SUFFIX = ".warc.zst"

# The reader rejects larger frames, compressed or decompressed, so malicious input cannot exhaust a task's memory.
MAX_RECORD_BYTES = 1 << 30

# Each archive's compression dictionary is trained on its first records, until they total _TRAINING_BYTES.
_TRAINING_BYTES = 1 << 20
_DICTIONARY_BYTES = 32 << 10

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_PAGES_PER_SLICE = 64

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _format_page_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = payload_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return format_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return format_record(headers | revisit_headers, http_head.encode())


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a Zstandard dictionary on sample records, or return None if there are too few."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=200, d=8, f=18)
    except zstandard.ZstdError:
        return None


def _write_archive(records: Iterator[bytes], output_dir: str) -> dict[str, Any] | None:
    """Atomically write a task's records, if any, to one archive. Task retries use the same file name."""
    samples, sample_bytes = [], 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return None
    dictionary = _train_dictionary(samples)
    task = TaskContext.get()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_system, path = _resolve_filesystem(output_dir)
    name = f"part-{task.partitionId():06d}{ARCHIVE_SUFFIX}"
    temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        if dictionary is not None:
            stream.write(build_dictionary_frame(dictionary))
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            n_records += 1
    file_system.move(temp_path, f"{path}/{name}")
    return {"archive": name, "n_records": n_records}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page and one archive per task, and return the ``manifest`` table listing the archives.

    The payload is ``html`` in UTF-8, of any length; null is treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` gets a response
    record and the others get revisit records. Rows tied for that id are all responses, a null id sorts
    lowest, and duplicate rows each get a record. URLs are percent-encoded as needed for the header, and a
    missing URL becomes ``about:blank``. Other columns are ignored. Empty input writes no archive, and
    the write fails if ``output_dir`` already has a manifest.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = Location(spark, output_dir).uri()
    manifest = Location(spark, output_dir) / "manifest"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if manifest_row := _write_archive(
            (
                _format_page_record(page, date)
                for batch in batches
                for page in batch.to_pylist()
            ),
            uri,
        ):
            yield pa.RecordBatch.from_pylist([manifest_row])

    payloads = project(
        pages,
        "page_id",
        url="make_valid_utf8(url)",
        payload="binary(coalesce(html, ''))",
    )
    hashed = with_columns(payloads, content="unhex(sha2(payload, 256))")
    with Scratch(spark, "warc") as scratch:
        eligible = hashed.where(f"length(payload) >= {int(min_revisit_bytes)}")
        groups = aggregate(
            eligible, ["content"], original="max(page_id)", copies="count(*)"
        )
        duplicates = scratch.store(groups.where("copies > 1"))
        hot_buckets = find_hot_buckets(
            duplicates, ["content"], "copies", _PAGES_PER_SLICE
        )
        joined = lookup_join(
            hashed, duplicates, ["content"], salt="hash(page_id)", hot=hot_buckets
        )
        records = project(
            joined,
            "page_id",
            "url",
            "payload",
            refers_to="IF(page_id <=> original, NULL, original)",
        )
        archives = map_batches(
            records, write_partition, "archive string, n_records bigint"
        )
        archives.write.parquet(manifest.path)
    return spark.read.schema(archives.schema).parquet(manifest.path)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_to_row(record: WarcRecord | InvalidWarcError) -> dict[str, Any]:
    if isinstance(record, InvalidWarcError):
        return {"error": str(record)}
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_int64(get_header("page-id")),
        "refers_to": _parse_int64(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": (
            _parse_int64(record.http_headers.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": get_header("warc-payload-digest", "")
        .partition(":")[2]
        .upper()
        or None,
        "payload": None if is_revisit else record.payload,
    }


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` (a directory, file or glob) into one row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records, whose
    ``payload`` is null. A record with an invalid checksum, header, length or digest fails the job; with
    ``strict=False`` it produces a row with only ``archive``, ``offset`` and ``error`` set. Archives of any
    size are streamed, and an empty file or directory returns no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            file_system, file_path = _resolve_filesystem(uri)
            with file_system.open_input_stream(
                file_path, compression=None, buffer_size=BATCH_BYTES
            ) as stream:
                for offset, record in read_records(stream, max_record_bytes):
                    if strict and isinstance(record, InvalidWarcError):
                        raise InvalidWarcError(f"{uri}, byte {offset}: {record}")
                    rows.append(
                        {"archive": uri, "offset": offset} | _record_to_row(record)
                    )
                    buffered_bytes += sum(
                        len(value)
                        for value in rows[-1].values()
                        if isinstance(value, str | bytes)
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    ).select("_metadata.file_path")
    return map_batches(files, read_partition, from_arrow_schema(_RECORD_SCHEMA).toDDL())
