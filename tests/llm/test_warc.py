"""Tests for WARC archive round trips and corruption detection."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from campusmart.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from campusmart.llm.warc_records import (
    READ_BYTES,
    WarcRecord,
    WarcError,
    gzip_record,
    read_records,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)


def member(block: bytes, *fields: str, length: int | None = None) -> bytes:
    """Build a gzip member containing a synthetic WARC record, without using the library's writer."""
    header_lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *fields,
        f"content-length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


def test_round_trip_with_revisits_and_edge_cases(frame, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = random.Random(0).randbytes(1_500_000).hex()
    # Synthetic inputs: a payload that mimics a record boundary, and a URL that attempts header injection.
    boundary_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    injection_url = "http://a/ b\r\nWARC-Type: revisit"
    pages = [
        (3, "u", large),
        (9, "u", large),
        (9, "u", large),
        (None, "u", large),
        (4, "u", small),
        (5, "u", small),
    ]
    pages += [
        (6, None, None),
        (7, injection_url, boundary_payload),
        (8, "u", huge),
        (2**40, "u", ""),
    ]
    archives = write_archives(
        with_conflicting_columns(frame(PAGE_SCHEMA, *pages)),
        f"{tmp_path}/a b",
        CAPTURED_AT,
        file_bytes=900,
    )
    records = resolve_revisits(read_archives(archives), ["page_id", "payload"])

    rows = records.collect()
    actual = [
        (
            row.page_id,
            bytes(row.original.payload if row.original else row.payload).decode(),
        )
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((page_id, html or "") for page_id, _, html in pages), key=str
    )
    revisits = records.filter("record_type = 'revisit'")
    assert collect_sorted_tuples(
        revisits, "page_id", "original.page_id", "payload"
    ) == [(None, 9, None), (3, 9, None)]
    assert {row.url for row in rows} == {
        "u",
        "about:blank",
        "http://a/%20b%0D%0AWARC-Type:%20revisit",
    }
    assert {row.date for row in rows} == {"2026-01-02T03:04:05Z"} and len(
        {row.path for row in rows}
    ) > 2
    for row in rows:
        assert gzip.decompress(
            Path(row.path.removeprefix("file:")).read_bytes()[row.offset :]
        ).startswith(b"WARC/1.1")


def test_ignores_files_from_failed_task_attempts(spark, frame, tmp_path):
    write_archives(frame(PAGE_SCHEMA, (1, "u", "page")), str(tmp_path), CAPTURED_AT)
    (tmp_path / "pages-lost.warc.gz").write_bytes(member(b"again")[:-5])
    assert collect_sorted_tuples(
        read_archives(list_archives(spark, str(tmp_path))), "page_id"
    ) == [(1,)]


def test_empty_input_produces_no_records(frame, tmp_path):
    records = read_archives(
        write_archives(frame(PAGE_SCHEMA), str(tmp_path), CAPTURED_AT)
    )
    assert resolve_revisits(records, ["page_id"]).collect() == []


def test_corrupt_external_archive_raises_if_strict_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(
        member(b"one") + member(b"two", length=2) + member(b"three")
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(PythonException, match="a.warc.gz at byte"):
        read_archives(archives).collect()
    rows = (
        read_archives(archives.union(archives), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [(row.payload, bool(row.damage)) for row in rows] == [
        (b"one", False),
        (None, True),
        (b"three", False),
    ]


def test_gzip_members_can_end_anywhere_in_read_buffer():
    rng = random.Random(1)
    for size in (0, 1, *range(READ_BYTES - 250, READ_BYTES - 50), 5 * READ_BYTES):
        block = rng.randbytes(size)
        first_member = gzip_record({"WARC-Type": "resource"}, block)
        records = list(read_records(io.BytesIO(first_member + member(b"next"))))
        assert [(offset, record.payload) for offset, record in records] == [
            (0, block),
            (len(first_member), b"next"),
        ]


def test_parses_hex_digests_and_folded_headers():
    digest = f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    ((_, record),) = read_records(
        io.BytesIO(member(b"body", digest, "Note: one\r\n\ttwo"))
    )
    assert record.fields["note"] == "one two"


# Each record is corrupted on purpose.
@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (member(b"body", length=3), "does not frame"),
        (member(b"body", length=9), "does not frame"),
        (
            member(b"body", f"WARC-Block-Digest: sha1:{'A' * 32}"),
            "block-digest does not match",
        ),
        (
            member(b"body", f"WARC-Payload-Digest: sha1:{'0' * 40}"),
            "payload-digest does not match",
        ),
        (member(b"body", "WARC-Block-Digest: rot13:obql"), "unreadable digest"),
        (member(b"body")[:-8] + bytes(8), "broken gzip"),
        (bytes(READ_BYTES - 1), "broken gzip"),
        (gzip.compress(b"not a record", mtime=0), "no WARC version"),
        (member(bytes(10**6)), "more than 5000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_resumes_after_corrupt_record(damaged, message):
    valid = member(b"good")
    (_, first), (error_offset, error), (resume_offset, last) = read_records(
        io.BytesIO(valid + damaged + valid), max_bytes=5000
    )
    assert isinstance(first, WarcRecord) and first == last
    assert isinstance(error, WarcError) and message in str(error)
    assert (error_offset, resume_offset) == (len(valid), len(valid) + len(damaged))


def test_reports_truncated_archive():
    ((_, error),) = read_records(io.BytesIO(member(b"body")[:-3]))
    assert "truncated" in str(error)


def test_max_record_size_is_configurable(frame, tmp_path):
    archives = write_archives(
        frame(PAGE_SCHEMA, (1, None, "x" * 9000), (2, None, "y")),
        f"{tmp_path}/archives",
        CAPTURED_AT,
    )
    records = read_archives(archives, strict=False, max_record_bytes=5000)
    assert collect_sorted_tuples(records, "page_id", "damage") == [
        (None, "record of more than 5000 bytes"),
        (2, None),
    ]
