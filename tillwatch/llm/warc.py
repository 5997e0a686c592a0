"""Write pages to WARC archives with payload deduplication, and read them back.

Each task streams whole files through pyarrow's file systems, so the folder must be accessible
to all executors.
"""

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.warc_records import (
    Record,
    compress_record,
    read_records,
    format_sha1_digest,
)
from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.sources.files import Folder, resolve_hadoop_path
from tillwatch.sources.scratch import materialize, working_copies

# A read task emits a batch once its buffered rows reach roughly this size.
BATCH_BYTES = 8 << 20

_ARCHIVE_GLOB = "*.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_record_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per row to a folder with no existing archives and return the record count.

    The payload is the full ``html`` as UTF-8, with null treated as empty. Among duplicate payloads
    of at least ``min_revisit_bytes``, rows with the highest ``page_id`` (null sorts lowest) become
    responses, and the rest become revisits that refer to one of them. Duplicate rows produce
    duplicate records. A null or empty ``url`` becomes ``about:blank``; spaces and control
    characters are percent-encoded. Other columns are ignored. Empty input creates an empty folder.

    Each task writes a temporary file and renames it by partition id once complete, so a retry
    overwrites the previous attempt and readers never see a partial file.
    """
    spark = pages_df.sparkSession
    if Folder(spark, folder).glob(_ARCHIVE_GLOB):
        raise FileExistsError(f"{folder} already holds archives")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    location = file_system.makeQualified(path).toString()
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        record_count = _write_file(
            location, (_build_page_record(row, warc_date) for row in rows)
        )
        yield pa.record_batch({"records": [record_count]})

    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages_df.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", sha2("payload", 256))
    grouped_by_hash = payloads_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    original_page = F.max(struct("page_id", "url")).alias("original")
    duplicates_df = (
        grouped_by_hash.agg(original_page, count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    with working_copies(spark) as materialize_temp:
        joined_df = lookup(
            payloads_df,
            broadcast_if_small(materialize_temp(duplicates_df)),
            ["content"],
        )
        (total_records,) = (
            joined_df.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()
        )
    return total_records or 0


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under a folder into one row per record, verifying digests.

    A corrupt record yields a row with ``archive``, ``offset`` and ``problem`` set, and does not
    affect other records. A revisit has an ``original_record_id`` instead of a payload. If
    ``payloads`` is false, payloads are still read and verified but returned as null. ``page_id``
    is null for third-party archives.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                yield from _read_file(archive, payloads)

    reader = spark.read.options(pathGlobFilter=_ARCHIVE_GLOB, recursiveFileLookup=True)
    files_df = reader.load(folder, "binaryFile")
    records_df = files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_archives``, with revisit payloads filled in.

    Each revisit gets the payload of its original record, and that record's ``page_id`` as
    ``refers_to``. Both stay null if the original is not in any archive. A corrupt record fails
    the job.
    """
    error_message = format_string(
        "damaged record in %s at %d: %s", "archive", "offset", "problem"
    )
    record_type = when(isnull("problem"), col("record_type")).otherwise(
        raise_error(error_message)
    )
    captures_df = materialize(
        records_df.where(record_type.isin("response", "revisit")).drop("problem")
    )

    referenced_ids_df = captures_df.select("original_record_id").dropna().distinct()
    original = struct("page_id", "payload_bytes", "payload").alias("original")
    responses_df = captures_df.where("record_type = 'response'")
    originals_df = responses_df.select(
        col("record_id").alias("original_record_id"), original
    )
    originals_df = originals_df.join(referenced_ids_df, "original_record_id", "semi")
    joined_df = lookup(
        captures_df,
        originals_df.dropDuplicates(referenced_ids_df.columns),
        referenced_ids_df.columns,
    )

    def coalesce_with_original(name: str) -> Column:
        return coalesce(name, f"original.{name}")

    payload_cols = {
        name: coalesce_with_original(name) for name in ("payload_bytes", "payload")
    }
    return joined_df.withColumns(
        payload_cols | {"refers_to": col("original.page_id")}
    ).drop("original")


def _open_location(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop location, adding the URI escapes it lacks."""
    return FileSystem.from_uri(quote(location, safe=":/@"))


def _write_file(location: str, members: Iterator[bytes]) -> int:
    if (first_member := next(members, None)) is None:
        return 0
    file_system, folder = _open_location(location)
    task_context, record_count = TaskContext.get(), 0
    temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in itertools.chain([first_member], members):
            stream.write(member)
            record_count += 1
    file_system.move(
        temp_path, f"{folder}/pages-{task_context.partitionId():06}.warc.gz"
    )
    return record_count


def _build_page_record(row: dict, warc_date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    http_header = _HTTP_HEADER % len(payload) + b"\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(row, row["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == row["page_id"]:
        return compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["content"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return compress_record(fields | revisit_fields, http_header)


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, content_hash: str) -> str:
    """Build a deterministic id, so any task can reference an original without waiting for it."""
    name = f"{page['page_id']} {_target_uri(page)} {content_hash}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_file(archive: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    file_system, path = _open_location(archive)
    rows, buffered_bytes = [], 0
    with file_system.open_input_file(path) as stream:
        for record in read_records(stream):
            rows.append(_record_to_row(archive, record, payloads))
            buffered_bytes += len(record.payload or b"") + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(archive: str, record: Record, payloads: bool) -> dict:
    get_field = record.fields.get
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "original_record_id": get_field("warc-refers-to"),
        "page_id": get_field("page-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "payload_digest": get_field("warc-payload-digest"),
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if payloads else None,
        "problem": record.problem,
    }
