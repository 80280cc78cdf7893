"""Upserts into persistent tables: the review corpus and the run statistics.

Each stored row records the version of the change it came from and an ``action``: kept from the initial load,
updated, or inserted. A change replaces a row only if its version is newer. Merges are therefore idempotent, and can be
restarted and reordered without altering the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from topicloom.cluster import broadcast_if_small, materialize
from topicloom.sources.keyed_table import KeyedTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class MergedTable(KeyedTable):
    """A keyed table whose changes are versioned by the ``order`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        order: Sequence[str],
    ) -> None:
        super().__init__(spark, path, key, schema)
        self._order = order

    def start_with(self, initial_rows: DataFrame) -> None:
        """Initialize the table unless it already exists. ``initial_rows`` must have unique keys."""
        if not self.exists():
            merge_metadata = {column: lit(None) for column in self._order} | {
                "action": lit(KEPT)
            }
            self.upsert(initial_rows.withColumns(merge_metadata))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest change per key. Only changed rows are written, and stored rows are filtered in place."""
        version = struct(*self._order)
        payload = struct(*changes.drop(self.key).columns)
        latest = (
            changes.groupBy(self.key)
            .agg(max_by(payload, version).alias("row"))
            .select(self.key, "row.*")
        )
        matched = self.read().join(
            broadcast_if_small(changes.select(self.key)), self.key, "left_semi"
        )
        stored = matched.select(
            self.key,
            version.alias("stored_moment"),
            col("action").alias("stored_action"),
        )
        stored_action = col("stored_action")
        is_newer = (
            stored_action.isNull()
            | (stored_action == KEPT)
            | (version > col("stored_moment"))
        )
        action = when(stored_action.isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
        self.upsert(
            latest.join(stored, self.key, "left")
            .filter(is_newer)
            .withColumn("action", action)
        )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, assuming rows with the same key are identical. Only keys and duplicate rows are shuffled."""
    duplicate_keys = broadcast_if_small(
        materialize(df.groupBy(key).count().filter(col("count") > 1).select(key))
    )
    return df.join(duplicate_keys, key, "left_anti").union(
        df.join(duplicate_keys, key, "left_semi").distinct()
    )


def corpus_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the corpus table, which keeps the text from the export line with the highest line_id for each review."""
    schema = "review_id string, text string, line_id bigint, action string"
    return MergedTable(spark, path, "review_id", schema, order=["line_id"])


def statistics_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the statistics table, which keeps the latest record for each run, ordered by file_id and then line_no."""
    schema = (
        "run_id bigint, corpus string, optimizer string, k int, iterations int, fit_seconds bigint, "
        "test_log_perplexity double, action string, file_id bigint, line_no int"
    )
    return MergedTable(spark, path, "run_id", schema, order=["file_id", "line_no"])
