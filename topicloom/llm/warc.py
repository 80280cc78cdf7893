"""Read and write WARC archives of pages, deduplicating payloads with revisit records.

Tasks stream pages to ``.warc.gz`` files on any file system Arrow supports. A file is renamed to its final path only
once complete, and file names are unique per task attempt, so a zombie attempt cannot overwrite the output of its retry.
The manifest lists only files from attempts that Spark committed, so readers must use it instead of a directory listing.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import broadcast_if_small, map_batches
from topicloom.llm import warc_records
from topicloom.llm.tables import null_to_empty, store
from topicloom.llm.warc_records import WarcRecord, encode_header_uri
from topicloom.sources import files
from topicloom.sources.tables import write_table

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
CAPTURE_SCHEMA = (
    "page_id bigint, url string, timestamp string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, archive string, offset bigint, length bigint"
)
_DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    crawl_time: datetime | None = None,
    time_column: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to ``folder``; return the manifest (archive, n_records).

    Record timestamps come from ``time_column``, falling back to ``crawl_time`` (default: now). Among identical payloads
    of at least ``MIN_REVISIT_BYTES``, the row with the smallest page_id becomes a response and the rest are revisits.

    Null html becomes an empty payload, and the header for a null url or page_id is omitted. Null page_ids sort last.
    Duplicate rows each get a record, and all rows tied for the smallest id are responses. Long pages are not truncated,
    other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds the archives of a crawl")
    default_time = lit(int((crawl_time or datetime.now(UTC)).timestamp())).cast("long")
    epoch_seconds = (
        coalesce(unix_seconds(time_column), default_time)
        if time_column
        else default_time
    )
    payload = null_to_empty("html").cast("binary")
    join_key = struct(
        col("page_id").cast("long").alias("page_id"), sha2(payload, 256).alias("digest")
    )
    rows = pages.select(
        join_key.alias("identity"),
        "url",
        epoch_seconds.alias("seconds"),
        payload.alias("payload"),
    )
    # Include page_id in the join key to avoid skew: a third of all pages may share one payload digest.
    rows = rows.join(
        broadcast_if_small(store(_find_revisits(rows), "revisits")), "identity", "left"
    )
    output_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        raw_records = (
            _build_record(page) for chunk in chunks for page in chunk.to_pylist()
        )
        records = (
            warc_records.serialize_record(headers, block, compression_level)
            for headers, block in raw_records
        )
        task = TaskContext.get()
        for file_index, first_record in enumerate(records):
            archive = f"{output_uri}/pages-{task.partitionId():06}-{task.taskAttemptId()}-{file_index:03}.warc.gz"
            n_records = _write_archive(
                archive, chain([first_record], records), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    return write_table(
        map_batches(rows, write_partition, "archive string, n_records bigint"),
        folder,
        "manifest",
    )


def read_captures(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the archives in ``manifest`` as ``CAPTURE_SCHEMA`` rows, one task per archive, optionally with ``payload``.

    For responses, the size and digest are computed from the payload, and a mismatch with the digest header raises an
    error. For revisits, the original payload's size and digest are read from the headers, and the payload is null.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, buffered_bytes = [], 0
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            fs, path = FileSystem.from_uri(to_arrow_uri(archive))
            with fs.open_input_stream(
                path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                for offset, length, record in warc_records.iter_records(stream):
                    if record.headers["warc-type"] in ("response", "revisit"):
                        captures.append(
                            _record_to_capture(record)
                            | {"archive": archive, "offset": offset, "length": length}
                        )
                        buffered_bytes += length + len(record.block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, arrow_schema)
                        captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    return map_batches(
        manifest.select("archive").repartitionByRange(
            max(manifest.count(), 1), "archive"
        ),
        read,
        schema,
    )


def fetch_record(archive: str, offset: int, length: int) -> WarcRecord:
    """Read a single record using its offset and length from the capture index."""
    fs, path = FileSystem.from_uri(to_arrow_uri(archive))
    with fs.open_input_file(path) as file:
        return next(warc_records.iter_records(BytesIO(file.read_at(length, offset))))[2]


def to_arrow_uri(uri: str) -> str:
    """Rewrite Spark's ``s3a`` and ``s3n`` URI schemes, which Arrow does not support, to ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return the join key (``identity``) of each page with a duplicate payload, and the ``original`` it refers to."""
    candidates = rows.where(octet_length("payload") >= MIN_REVISIT_BYTES)
    digests = store(
        candidates.select("identity.*", "url", "seconds"), "payload_digests"
    )
    original = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url", "seconds")
    )
    digest_counts = digests.groupBy("digest").agg(
        original.alias("original"), count("*").alias("n")
    )
    originals = store(digest_counts.where(col("n") > 1).drop("n"), "originals")
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    duplicates = digests.join(broadcast_if_small(originals), "digest").where(
        ~is_original
    )
    return duplicates.select(
        struct("page_id", "digest").alias("identity"), "original"
    ).distinct()


def _build_record(page: dict) -> tuple[dict, bytes]:
    capture = page | page["identity"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, capture["digest"]),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": encode_header_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": capture["page_id"],
    }
    http_headers = warc_records.build_http_headers(len(page["payload"]))
    if not original:
        return headers, http_headers + page["payload"]
    return (
        headers
        | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, capture["digest"]),
            "WARC-Refers-To-Target-URI": encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "Refers-To-Page-ID": original["page_id"],
        },
        http_headers,
    )


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic record ID so that a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {page['url']} {page['seconds']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(page: dict) -> str:
    return datetime.fromtimestamp(page["seconds"], UTC).strftime(_DATE_FORMAT)


def _write_archive(archive: str, records: Iterator[bytes], archive_bytes: int) -> int:
    """Write records until the iterator is exhausted or the file reaches ``archive_bytes``; return the record count."""
    fs, path = FileSystem.from_uri(to_arrow_uri(archive))
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    n_records = 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, archive).urn}>",
        "WARC-Date": datetime.now(UTC).strftime(_DATE_FORMAT),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(
            warc_records.serialize_record(
                warcinfo, b"software: topicloom\r\nformat: WARC File Format 1.1\r\n", 1
            )
        )
        for record in records:
            stream.write(record)
            n_records += 1
            if stream.tell() >= archive_bytes:
                break
    fs.move(temp_path, path)
    return n_records


def _record_to_capture(record: WarcRecord) -> dict:
    headers, (http_headers, payload) = record.headers, record.http()
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
    else:
        expected_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if algorithm == "sha256" and expected_digest != digest:
            raise ValueError(
                f"the payload of record {headers['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "timestamp": headers["warc-date"],
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
