"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted archives."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from funnelworks.llm.definitions import ARCHIVED_PAGES_SQL
from funnelworks.llm.queries import archived_pages
from funnelworks.llm.tables import SCHEMAS
from funnelworks.llm.warc import read_archives, write_archives
from funnelworks.llm.warc_format import InvalidWarcError, read_records
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_statement,
    generate_text,
    make_df,
    add_extra_columns,
)

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-date:\r\n 2026-01-02T03:04:05Z\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def parse_payloads_or_errors(archive, max_bytes=1 << 20):
    records = (record for _, record in read_records(io.BytesIO(archive), max_bytes))
    return [
        str(record) if isinstance(record, InvalidWarcError) else record.payload
        for record in records
    ]


def create_pages_df(spark, rows):
    return add_extra_columns(
        make_df(spark, SCHEMAS["pages"], rows), "payload", "refers_to"
    )


@pytest.mark.parametrize("store", [bytes, frame])
def test_reads_dictionary_from_leading_frame(store):
    dictionary_bytes = store(RECORD)
    compressed = frame(RECORD, dict_data=zstandard.ZstdCompressionDict(RECORD))
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes))
        + dictionary_bytes
        + compressed
        + extension_frame
        + compressed
    )
    assert parse_payloads_or_errors(archive) == [b"hello", b"hello"]
    assert "cannot be decoded" in parse_payloads_or_errors(compressed)[0]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (frame(RECORD.replace(b"WARC/1.0", b"WARC/9")), "no WARC"),
        (
            frame(RECORD.replace(b"WARC-Type: resource\r\n", b"")),
            "missing header warc-type",
        ),
        (frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "no name"),
        (frame(RECORD.replace(b"Length: 5", b"Length: 4")), "stated length"),
        (frame(RECORD.replace(b"Length: 5", b"Length: five")), "stated length"),
        (frame(RECORD[:-2]), "stated length"),
        (frame(RECORD + RECORD), "stated length"),
        (frame(RECORD.replace(b"hello", b"jello")), "stated digest"),
        (frame(RECORD)[:-4] + b"\0\0\0\0", "cannot be decoded"),
        (frame(b"a" * (2 << 20)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, reason):
    before, error, after = parse_payloads_or_errors(
        frame(RECORD) + damaged + frame(RECORD, write_content_size=False)
    )
    assert before == after == b"hello" and reason in error


def test_stops_reading_archive_on_framing_error():
    assert parse_payloads_or_errors(frame(RECORD) + frame(RECORD)[:-9]) == [
        b"hello",
        "the archive ends inside a frame",
    ]
    assert parse_payloads_or_errors(b"plain text" + frame(RECORD)) == [
        "no Zstandard frame begins here"
    ]
    assert parse_payloads_or_errors(b"") == []


def test_edge_case_pages_round_trip(either_session, tmp_path):
    long_text = generate_text(1, 400_000)
    rows = [
        ((1, "http://a.example/é \r\nWARC-Type: x", "same"), "revisit", 3),
        ((3, None, "same"), "response", None),
        ((3, None, "same"), "response", None),
        ((None, "http://a.example/", "same"), "revisit", 3),
        ((4, "", None), "revisit", 5),
        ((5, "http://a.example/", ""), "response", None),
        ((-6, "http://a.example/", "\r\n\r\nWARC/1.1 日本\r\n\r\n"), "response", None),
        ((None, "http://a.example/", long_text), "response", None),
        *(
            ((page_id, "http://b.example/", "hot"), "revisit", 400)
            for page_id in range(100, 400)
        ),
        ((400, "http://b.example/", "hot"), "response", None),
    ]
    archive_dir = str(tmp_path / "with space")
    manifest_df = write_archives(
        create_pages_df(either_session, [page for page, _, _ in rows]),
        archive_dir,
        CAPTURED_AT,
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)
    expected = []
    for (page_id, _, html), record_type, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                digest,
                None if refers_to else payload,
            )
        )
    records = read_archives(either_session, archive_dir).toArrow().to_pylist()
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(
        ([record[name] for name in columns] for record in records), expected
    )
    response_ids = {
        record["record_id"] for record in records if record["record_type"] == "response"
    }
    assert {record["refers_to_record"] for record in records} <= response_ids | {None}
    assert {"about:blank", "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x"} <= {
        record["url"] for record in records
    }


def test_archives_start_with_dictionary_and_small_payloads_can_skip_deduplication(
    spark, tmp_path
):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<p>{generate_text(n, 80)}</p>" if n > 1 else "tiny",
        )
        for n in range(200)
    ]
    write_archives(
        create_pages_df(spark, rows), str(tmp_path), CAPTURED_AT, min_revisit_bytes=5
    )
    assert {file.read_bytes()[:4] for file in tmp_path.glob("*.warc.zst")} == {
        struct.pack("<I", 0x184D2A5D)
    }
    assert [
        row.record_type for row in read_archives(spark, str(tmp_path)).collect()
    ] == ["response"] * 200
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(create_pages_df(spark, rows), str(tmp_path), CAPTURED_AT)


def test_corrupt_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(frame(RECORD) + frame(RECORD)[:20])
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()
    records = (
        read_archives(spark, str(tmp_path), strict=False)
        .select("offset", "payload_bytes", "error")
        .collect()
    )
    assert records == [
        (0, 5, None),
        (len(frame(RECORD)), None, "the archive ends inside a frame"),
    ]


def test_empty_table(spark, output):
    assert (
        write_archives(create_pages_df(spark, []), output, CAPTURED_AT).count()
        == read_archives(spark, output).count()
        == 0
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_statement(
        archived_pages(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )
