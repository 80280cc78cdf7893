"""Train/test split assignment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from topicloom.cluster import materialize
from topicloom.functions.buckets import TEST, TRAIN, TRAIN_PERCENT, assign_split


def with_hash_split(documents: DataFrame, key: str = "review_id") -> DataFrame:
    """Add ``split`` by hashing the key. The result is deterministic across clusters, and duplicates share a split."""
    return documents.withColumn("split", assign_split(key))


def with_random_split(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``split`` by seeded random sampling of rows.

    Sampling depends on partitioning, so the input is materialized first to prevent task retries from moving rows
    between splits.
    """
    train, test = materialize(documents).randomSplit(
        [float(TRAIN_PERCENT), 100.0 - TRAIN_PERCENT], seed
    )
    return train.withColumn("split", lit(TRAIN)).unionByName(
        test.withColumn("split", lit(TEST))
    )
