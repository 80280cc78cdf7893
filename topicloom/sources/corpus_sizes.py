"""Nested corpora of increasing size, stored as JSON Lines directories that the topic jobs can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from topicloom.functions.buckets import enclosing_corpus_sizes, min_corpus_size
from topicloom.sources.review_json import REVIEW_FIELDS


def write_sized_corpora(reviews: DataFrame, output_dir: str) -> None:
    """Write each corpus to the partition ``sizes/size=<n>``, in one pass over the reviews and without a shuffle."""
    corpora_df = reviews.select(
        "review_id",
        "text",
        explode(enclosing_corpus_sizes(min_corpus_size())).alias("size"),
    )
    writer = corpora_df.write.partitionBy("size").option(
        "partitionOverwriteMode", "static"
    )
    writer.json(f"{output_dir}/sizes", mode="overwrite", ignoreNullFields=False)


def read_sized_corpora(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the corpora written by ``write_sized_corpora``: review_id, text, size."""
    reader = spark.read.schema(f"{REVIEW_FIELDS}, size int").option(
        "maxStringLen", 2**31 - 1
    )
    return reader.json(f"{output_dir}/sizes", mode="FAILFAST")
