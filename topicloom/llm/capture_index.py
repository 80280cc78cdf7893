"""Build an index of all captures, ordered by URL key and timestamp, using an external merge sort.

Each read task sorts its captures into bounded-size runs and writes them to shared storage. The runs are then
range-partitioned into evenly sized shards, and one task per shard merges its run segments with a loser tree, so no
data is sorted twice. Partition boundaries use the full sort key, including the record's archive and offset, so even
a single URL with many captures is spread across shards.
"""

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from topicloom.cluster import map_batches
from topicloom.llm import loser_tree
from topicloom.llm.tables import store
from topicloom.sources.tables import write_table

SORT_COLUMNS = ("url_key", "timestamp", "archive", "offset")
CAPTURES_PER_RUN = 100_000
CAPTURES_PER_SHARD = 200_000

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
_TRACKING_PARAM_PATTERN = re.compile(r"utm_|(?:gclid|fbclid)=")


def url_key(url: str | None) -> str:
    """Canonicalize a URL to SURT form (e.g. ``com,example)/a?b=1``) so that pages from the same site sort together.

    Ignores case, scheme, user info, "www", default ports, trailing slashes, tracking parameters, query parameter order
    and the fragment. Returns an empty key for a null or empty URL.
    """
    if not url:
        return ""
    host, port, path, query = _URL_PATTERN.match(url.strip().lower()).groups("")
    labels = re.sub(r"^www[0-9]*\.", "", host).strip(".").split(".")
    surt_host = (
        host
        if host.startswith("[") or labels[-1].isdigit()
        else ",".join(reversed(labels))
    )
    parameters = "&".join(
        sorted(
            part
            for part in query.split("&")
            if part and not _TRACKING_PARAM_PATTERN.match(part)
        )
    )
    port = "" if port in ("", "80", "443") else f":{port}"
    return f"{surt_host}{port}){path.rstrip('/') or '/'}{'?' * bool(parameters)}{parameters}"


def write_index(
    captures: DataFrame,
    folder: str,
    run_captures: int = CAPTURES_PER_RUN,
    shard_captures: int = CAPTURES_PER_SHARD,
) -> DataFrame:
    """Write ``captures`` from any number of crawls to the ``index`` table in ``folder`` and return the table.

    Adds url_key, shard and line columns. Ordering by shard and line matches the file and row order, and sorts captures
    by ``SORT_COLUMNS``: each URL's captures are contiguous, oldest first, with ties broken by archive and offset.
    Captures without a URL sort first, duplicates are preserved, and empty input produces an empty index.
    """
    captures = captures.drop("url_key", "shard", "line")
    run_schema = captures.withColumn("url_key", lit("")).schema
    runs = store(
        map_batches(
            captures,
            lambda batches: _iter_sorted_runs(batches, run_captures),
            run_schema,
        ),
        "capture_runs",
    )
    n_shards = max(
        math.ceil(runs.count() / shard_captures),
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    merged_schema = runs.withColumn("line", lit(0).cast("long")).schema
    merged = map_batches(
        runs.repartitionByRange(n_shards, *SORT_COLUMNS), _merge_shard, merged_schema
    )
    return write_table(
        merged.withColumn("shard", spark_partition_id()), folder, "index"
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures of a URL, oldest first. Non-matching shards are skipped using Parquet statistics."""
    return index.where(col("url_key") == url_key(url)).orderBy("shard", "line")


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_captures: int
) -> Iterator[pa.RecordBatch]:
    def sort_buffer() -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(buffer)
            .sort_by([(name, "ascending") for name in SORT_COLUMNS])
            .to_batches()
            if buffer
            else []
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        batch = batch.append_column(
            "url_key", pa.array(map(url_key, batch["url"].to_pylist()), pa.string())
        )
        while len(batch):
            remaining_capacity = run_captures - sum(map(len, buffer))
            buffer.append(batch[:remaining_capacity])
            batch = batch[remaining_capacity:]
            if len(buffer[-1]) == remaining_capacity:
                yield from sort_buffer()
                buffer = []
    yield from sort_buffer()


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's run segments. A new segment starts wherever the key decreases, so any arrival order works."""
    buffer = list(batches)
    if not buffer:
        return
    shard = pa.Table.from_batches(buffer)
    keys = list(
        zip(
            *(shard[name].to_pandas().tolist() for name in SORT_COLUMNS),
            range(len(shard)),
            strict=True,
        )
    )
    run_bounds = [
        0,
        *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]),
        len(keys),
    ]
    row_indices = [
        key[-1]
        for key in loser_tree.merge(
            [keys[start:end] for start, end in pairwise(run_bounds)]
        )
    ]
    yield from shard.take(row_indices).append_column(
        "line", pa.array(np.arange(len(row_indices)))
    ).to_batches(10_000)
