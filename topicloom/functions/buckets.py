"""Hash-based assignment of documents to splits, corpus sizes and mini-batches.

Assignments depend only on the MD5 hash of the document key. They are deterministic across clusters and partitionings,
require no shuffle, and put duplicates of a document in the same bucket.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, lit, md5, sequence, substring, when

from topicloom.settings import MINI_BATCHES

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)
TRAIN_PERCENT = 80
CORPUS_SIZES = (1, 2, 3, 4, 5)


def split_bucket(key_col: str = "review_id") -> Column:
    """Hash the key to a bucket from 0 to 99. Buckets below the train percentage form the train split."""
    return _hash_bucket(key_col, first_digit=1, buckets=100)


def assign_split(
    key_col: str = "review_id", train_percent: int = TRAIN_PERCENT
) -> Column:
    return when(split_bucket(key_col) < train_percent, TRAIN).otherwise(TEST)


def min_corpus_size(key_col: str = "review_id") -> Column:
    """Return the smallest nested corpus size that includes the document, independent of its split."""
    return _hash_bucket(key_col, first_digit=9, buckets=len(CORPUS_SIZES)) + 1


def enclosing_corpus_sizes(min_size: Column | str) -> Column:
    """Return an array of all corpus sizes greater than or equal to ``min_size``."""
    return sequence(min_size, lit(CORPUS_SIZES[-1]))


def assign_mini_batch(
    key_col: str = "review_id", num_batches: int = MINI_BATCHES
) -> Column:
    return _hash_bucket(key_col, first_digit=1, buckets=num_batches)


def _hash_bucket(key_col: str, first_digit: int, buckets: int) -> Column:
    hex_digits = substring(md5(col(key_col).cast("string")), first_digit, 8)
    return (conv(hex_digits, 16, 10).cast("bigint") % buckets).cast("int")
