"""Tests that WARC archives round-trip exactly and that the merged capture index is globally sorted."""

import gzip
import hashlib
from datetime import UTC, datetime
from io import BytesIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from tests.llm.rows import table
from tests.tables import assert_rows_equal
from topicloom.llm import capture_index, loser_tree, warc, warc_records
from topicloom.sources.tables import write_table

DUPLICATE_PAYLOAD = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
PAGES = [
    (7, "http://a.example/7", DUPLICATE_PAYLOAD, "revisit", -2),
    (7, "http://a.example/7", DUPLICATE_PAYLOAD, "revisit", -2),
    (None, "http://a.example/none", DUPLICATE_PAYLOAD, "revisit", -2),
    (-2, None, DUPLICATE_PAYLOAD, "response", None),
    (8, "http://a.example/8", "é" * 50, "response", None),
    (8, "http://a.example/8", "é" * 50, "response", None),
    (9, "http://a.example/\r\nWARC-Type: x", "é" * 50, "revisit", 8),
    (9, "", "long " * 10**6, "response", None),
    (10, "http://b.example", "x" * 99, "response", None),
    (11, "http://b.example", "x" * 99, "response", None),
    (12, "http://[broken", None, "response", None),
    (13, "no scheme", "", "response", None),
]


def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(spark, tmp_path):
    pages = table(spark, "pages", PAGES, clashing=["payload", "identity", "original"])
    manifest = warc.write_archives(
        pages,
        f"{tmp_path}/my crawl",
        datetime(2024, 1, 2, tzinfo=UTC),
        archive_bytes=1500,
    )
    captures = warc.read_captures(manifest, with_payload=True)

    def build_expected_row(page_id, url, html, record_type, refers_to):
        payload = (html or "").encode()
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            None if refers_to else payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_rows_equal(
        captures.select(*columns), [build_expected_row(*page) for page in PAGES]
    )

    records = [
        warc.fetch_record(row.archive, row.offset, row.length)
        for row in captures.collect()
    ]
    response_ids = {
        record.headers["warc-record-id"]
        for record in records
        if record.headers["warc-type"] == "response"
    }
    assert {record.headers.get("warc-refers-to") for record in records} - {
        None
    } <= response_ids
    assert {record.headers["warc-date"] for record in records} == {
        "2024-01-02T00:00:00Z"
    }
    archives = list(tmp_path.glob("my crawl/*.warc.gz"))
    assert len(archives) == manifest.count() > 2
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{tmp_path}/my crawl")
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for path in archives
    )


def test_late_task_retry_does_not_overwrite_committed_archives(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        warc,
        "write_table",
        lambda df, *args: written_dfs.append(df) or write_table(df, *args),
    )
    manifest = warc.write_archives(table(spark, "pages", PAGES[-4:]), str(tmp_path))
    committed_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.warc.gz")
    }
    written_dfs[0].collect()
    assert committed_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in committed_mtimes.items()
    )
    assert_rows_equal(
        warc.read_captures(manifest).select("page_id"),
        [page[:1] for page in PAGES[-4:]],
    )


def test_to_arrow_uri_normalizes_s3_schemes():
    assert (
        warc.to_arrow_uri("s3a://example/crawl")
        == warc.to_arrow_uri("s3n://example/crawl")
        == "s3://example/crawl"
    )
    assert (
        warc.to_arrow_uri("hdfs://example/s3a://crawl") == "hdfs://example/s3a://crawl"
    )


def test_corrupt_archive_raises_with_record_offset():
    record = warc_records.serialize_record(
        {"WARC-Type": "resource"}, b"content" * 50, level=1
    )
    # Deliberately corrupt records: one truncated, one with an invalid checksum.
    for corrupt_record in (record[:-3], record[:-8] + b"\0\0\0\0" + record[-4:]):
        with pytest.raises(ValueError, match=f"offset {len(record)}"):
            list(warc_records.iter_records(BytesIO(record + corrupt_record)))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20))))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree.merge([sorted(run) for run in runs])) == sorted(
        item for run in runs for item in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://user@WWW.Example.com:443/A/?b=2&utm_source=x&a=1#top",
            "com,example)/a?a=1&b=2",
        ),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://192.0.2.1/x", "192.0.2.1)/x"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert capture_index.url_key(url) == key


def test_index_is_globally_sorted_and_hot_url_spans_multiple_shards(spark, tmp_path):
    urls = [
        f"http://site{i % 37}.example/" if i % 3 else "http://www.hot.example"
        for i in range(600)
    ]
    pages = table(
        spark,
        "pages",
        [
            *((page_id, url, "html") for page_id, url in enumerate(urls)),
            (600, None, None),
        ],
    )
    timestamped_pages = pages.withColumn(
        "fetched", timestamp_seconds(col("page_id") * 7919 % 100)
    )
    captures = warc.read_captures(
        warc.write_archives(timestamped_pages, str(tmp_path), time_column="fetched")
    )
    index = capture_index.write_index(
        captures, str(tmp_path), run_captures=45, shard_captures=60
    )

    rows = index.orderBy("shard", "line").collect()
    sort_keys = [
        tuple(row[name] for name in capture_index.SORT_COLUMNS) for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and sorted(
        row.page_id for row in rows
    ) == list(range(601))
    history = capture_index.get_capture_history(index, "https://hot.example/").collect()
    assert [row.page_id * 7919 % 100 for row in history] == sorted(
        page_id * 7919 % 100 for page_id in range(0, 600, 3)
    )
    assert len({row.shard for row in history}) > 2


def test_empty_input_produces_empty_index(spark, tmp_path):
    captures = warc.read_captures(
        warc.write_archives(table(spark, "pages", []), str(tmp_path))
    )
    assert_rows_equal(capture_index.write_index(captures, str(tmp_path)), [])
