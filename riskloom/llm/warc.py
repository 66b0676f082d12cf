"""Write pages as WARC web archives and read them back, tolerating corrupt data.

Executors stream whole files through ``pyarrow.fs``, one file per task at a time, so the directory must
be on a supported file system: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import logging
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import configure_arrow_batch_size
from riskloom.llm.tables import read_table
from riskloom.llm.warc_format import Span, serialize_record, scan, format_sha1_digest
from riskloom.operators.joins import join_lookup_tables
from riskloom.session import new_scratch_path, stage, repartition_for_parallelism
from riskloom.sources.files import HadoopFileStore

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUFFER_BYTES = 1024**2
BATCH_BYTES = 8 * 1024**2

SPAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` becomes
    the response record and the rest become revisit records. Null html is written as an empty payload and
    a null url as ``about:blank``. Null ids sort lowest, duplicate rows are all written, and other columns
    are ignored.

    Each partition is written to a temporary file that is renamed on completion, so a retried task
    overwrites its earlier attempt.
    """
    file_store = HadoopFileStore(pages.sparkSession, folder)
    if file_store.exists(file_store.root):
        raise FileExistsError(f"{folder} exists already")
    fs, path = _resolve_filesystem(file_store.root)
    fs.create_dir(path)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    duplicate_digests = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    records = join_lookup_tables(
        records,
        stage(duplicate_digests.drop("n_pages")),
        on=["digest"],
        row_id="page_id",
        how="left",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    configure_arrow_batch_size(pages.sparkSession)
    record_counts = records.mapInArrow(
        partial(_write_partition, file_store.root, date, compress), "n_records bigint"
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per byte range of the files under ``path``: either a valid record or a corrupt span.

    Valid records have passed the gzip checksum and the version line, header, length and digest checks.
    Corrupt spans are logged, and their ``damage`` column names the failed check. A file may mix
    uncompressed and gzipped records, a gzip member may hold any number of records, and empty files yield
    no rows. A record over 1 GiB is too large for a row and is reported as corrupt. A valid record nested
    in a corrupt uncompressed record is also recovered.
    """
    # Only the paths are read here; Spark assigns files to tasks by size.
    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    return paths_df.mapInArrow(_scan_files, from_arrow_schema(SPAN_SCHEMA))


def get_corrupt_spans(spans: DataFrame) -> DataFrame:
    """Return the byte ranges with no valid record, each with the check that failed at its start offset."""
    return spans.where("damage IS NOT NULL").select("path", "start", "end", "damage")


def resolve_revisits(
    spans: DataFrame, record_cols: dict[str, Column], payload_cols: dict[str, Column]
) -> DataFrame:
    """Return each record's ``record_type`` and ``record_cols``, plus ``payload_cols`` from the record with its payload.

    ``payload_cols`` may include the payload itself or only values derived from it. These columns are null
    for a revisit whose response record is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    records = stage(
        spans.where("damage IS NULL").select(
            "record_type",
            "record_id",
            F.col("fields")["warc-refers-to"].alias("response_id"),
            F.struct(
                *[column.alias(name) for name, column in record_cols.items()]
            ).alias("own"),
            F.struct(
                *[column.alias(name) for name, column in payload_cols.items()]
            ).alias("shared"),
        )
    )
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS response_id", "shared"
    ).dropDuplicates(["response_id"])
    revisits = records.where(is_revisit).drop("shared")
    revisits = join_lookup_tables(
        revisits, responses, on=["response_id"], row_id="record_id", how="left"
    )
    return non_revisits.unionByName(revisits).select("record_type", "own.*", "shared.*")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the size and digest of each page's resolved payload."""
    folder = new_scratch_path(spark, "archives")
    write_archives(
        repartition_for_parallelism(read_table(spark, data_dir, "pages"), "page_id"),
        folder,
    )
    page_id = F.col("fields")["page-id"].cast("bigint")
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": _base32_sha1(F.col("payload")),
    }
    records = resolve_revisits(
        scan_archives(spark, folder),
        {"page_id": page_id},
        {**payload_cols, "holder": page_id},
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder"))
    return records.select(
        "page_id", *payload_cols, "record_type", refers_to.alias("refers_to")
    )


def _base32_sha1(content: Column) -> Column:
    """Return the Base32 SHA-1 digest, converting each group of ten hex digits (40 bits) to eight Base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _serialize_page(page: dict[str, Any], date: str, compress: bool) -> bytes:
    digest = format_sha1_digest(page["digest"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

    is_revisit = page["response_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return serialize_record(
        fields,
        http_header % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
        compress,
    )


def _write_partition(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    task_context, (fs, path), n_records = (
        TaskContext.get(),
        _resolve_filesystem(folder),
        0,
    )
    temp_path = f"{path}/_draft-{task_context.taskAttemptId()}"
    with fs.open_output_stream(temp_path, buffer_size=BUFFER_BYTES) as archive:
        for page in chain([first_page], pages):
            archive.write(_serialize_page(page, date, compress))
            n_records += 1
    fs.move(
        temp_path,
        f"{path}/part-{task_context.partitionId():06d}.warc{'.gz' if compress else ''}",
    )
    yield pa.record_batch({"n_records": [n_records]})


def _span_to_row(path: str, span: Span) -> dict[str, Any]:
    row = {"path": path, "start": span.start, "end": span.end, "damage": span.damage}
    if span.record is None:
        logging.getLogger("riskloom").warning(
            "quarantined bytes %(start)d to %(end)d of %(path)s: %(damage)s", row
        )
        return row
    fields = span.record.fields
    record_metadata = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
    }
    return {**row, **record_metadata, "fields": fields, "payload": span.record.payload}


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as archive:
            for span in scan(io.BufferedReader(archive, BUFFER_BYTES), archive.size()):
                rows.append(_span_to_row(uri, span))
                n_bytes += span.end - span.start + len(rows[-1].get("payload", b""))
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SPAN_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SPAN_SCHEMA)


ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31), 1)), '')
           AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM holder THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM holder THEN holder END AS refers_to
FROM hashed
"""
