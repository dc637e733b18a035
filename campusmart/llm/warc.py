"""Read and write WARC archives, deduplicating payloads with revisit records.

Spark finds duplicates, distributes pages to writers and files to readers, and joins revisits to their responses.
Tasks stream the files through ``pyarrow.fs``, which supports local, HDFS, S3 and GCS paths.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from campusmart.llm.rows import AliasedColumns, SaltedRows, add_library_to_worker_path
from campusmart.llm.warc_records import (
    MAX_RECORD_BYTES,
    WarcRecord,
    WarcError,
    gzip_record,
    format_digest,
    read_records,
)
from campusmart.operators.aggregates import aggregate_by
from campusmart.sources import files
from campusmart.sources.scratch import save

MANIFEST = "manifest.parquet"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(33), 127)}

# Maps output columns to WARC header fields. ``Page-Id`` is an extension field added by this module's writer.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
}
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return each file's ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response and the rest as revisits of it. Each task attempt writes its own files, and Spark commits the manifest
    from successful attempts only, so losing an executor neither duplicates nor drops records.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL becomes ``about:blank``, and spaces
    and control characters in URLs are escaped. Null ids sort lowest, rows tied for the largest id are all responses,
    and duplicate rows each get a record. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    aliased = AliasedColumns(pages)
    payloads_df = aliased.rows.select(
        aliased["page_id"].cast("long").alias("page_id"),
        F.coalesce(aliased["url"], F.lit("about:blank")).alias("url"),
        F.coalesce(aliased["html"], F.lit("")).cast("binary").alias("payload"),
    )
    salted_pages = SaltedRows(
        payloads_df.withColumn("key", F.sha2("payload", 256)),
        ["key"],
        spread_by="page_id",
    )
    groups_df = salted_pages.groups(
        response_id=F.max("page_id"),
        pages=F.count_if(F.length("payload") >= min_revisit_bytes),
    )
    joined_df = salted_pages.join(
        groups_df.where(F.col("pages") > 1).drop("pages").hint("shuffle_hash"), "left"
    )

    add_library_to_worker_path(spark)
    write_partition = partial(
        _write_files,
        files.qualify_path(spark, folder),
        captured.astimezone(UTC),
        file_bytes,
    )
    joined_df.mapInArrow(write_partition, "path string").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` from the folder's manifest, falling back to a recursive ``*.warc.gz`` listing."""
    if files.exists(spark, manifest := f"{folder}/{MANIFEST}"):
        return spark.read.parquet(manifest)
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(folder)
    )
    return files_df.select("path")


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files in the ``path`` column into one row per record. Each file is read sequentially by a single task.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``date``, ``url``, ``page_id``
    and ``payload``, which is null for a revisit. The gzip checksum, the framing and the digests are verified. A
    corrupt record fails the job or, if not ``strict``, produces a row with the error message in ``damage``. Null paths
    are dropped, duplicate paths are read once, and an empty file has no records.

    A record that decompresses to more than ``max_record_bytes`` is treated as corrupt. The default only rejects records
    too large for a Spark row; lower it to limit task memory when reading untrusted archives.
    """
    paths = save(archives.select("path").dropna().distinct(), "archive-paths")
    add_library_to_worker_path(archives.sparkSession)
    partitioned_df = paths.rows.repartition(max(paths.row_count, 1))
    records_df = partitioned_df.mapInArrow(
        partial(_read_files, strict, max_record_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    return records_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of the given ``columns`` from the record that each revisit refers to.

    It is null for other record types and when the referenced record is missing. Only revisits are joined, and the join
    is salted because a frequently revisited page would cause skew. ``records`` is scanned four times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit") & F.isnotnull(
        "refers_to_record"
    )
    salted_revisits = SaltedRows(
        records.where(is_revisit), ["refers_to_record"], spread_by="record_id"
    )
    non_revisits_df = records.where(~is_revisit)
    targets_df = non_revisits_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.struct(*columns).alias("original"),
    )
    keys_df = salted_revisits.groups()
    originals_df = aggregate_by(
        keys_df.join(targets_df, "refers_to_record"),
        keys_df.columns,
        original=F.min("original"),
    )
    return salted_revisits.join(originals_df, "left").unionByName(
        non_revisits_df, allowMissingColumns=True
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        scheme, rest = "file", path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _make_record_id(page_id: int | None, payload_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_key}').urn}>"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    key: str,
    response_id: int | None,
) -> bytes:
    is_revisit = response_id not in (None, page_id)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, key),
        "WARC-Date": date,
        "WARC-Target-URI": url.translate(_URL_ESCAPES),
        "WARC-Payload-Digest": format_digest(payload),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(response_id, key) if is_revisit else None,
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return gzip_record(fields, http_header if is_revisit else http_header + payload)


def _write_files(
    folder: str, captured: datetime, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    members = (
        _build_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_member in members:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        file_system, location = _locate(path)
        with file_system.open_output_stream(
            location, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"path": [path]})


def _read_files(
    strict: bool, max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = _locate(path)
        with file_system.open_input_file(location) as file:
            for offset, record in read_records(
                BufferedReader(file, _BUFFER_BYTES), max_bytes
            ):
                if strict and isinstance(record, WarcError):
                    raise WarcError(f"{path} at byte {offset}: {record}")
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                buffered_bytes += _ROW_BYTES + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: WarcRecord | WarcError) -> dict:
    if isinstance(record, WarcError):
        return {"damage": str(record)}
    columns = {
        column: record.fields.get(field) for column, field in _FIELD_COLUMNS.items()
    }
    return columns | {
        "payload": None if columns["record_type"] == "revisit" else record.payload
    }
