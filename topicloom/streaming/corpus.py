"""Streaming jobs that keep the corpus and its vocabulary statistics up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lit,
    make_dt_interval,
    size,
    try_divide,
    weekday,
)
from pyspark.sql.streaming import DataStreamWriter

from topicloom.cluster import new_shared_path
from topicloom.functions.buckets import TRAIN, assign_split
from topicloom.operators.splits import with_hash_split
from topicloom.operators.terms import TermRule, WordList
from topicloom.operators.vocabulary import count_term_frequencies
from topicloom.plans.inputs import SAVED_CORPUS
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.review_json import ACCEPTED, parse_lines, with_outcome
from topicloom.sources.tables import read_vocabulary, stream_table
from topicloom.streaming.running import run_available_now, deduplicate_stream

# A review is late if it is loaded more than this many hours after it was posted.
LATENESS_THRESHOLD_HOURS = 7 * 24


def stream_review_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess export lines as they arrive, and append each document's terms to the ``lines`` table exactly once.

    Invalid lines go to ``lines/outcome=quarantined`` in the same commit.
    """
    output_dir = output_dir or new_shared_path(spark, "ingest")
    parsed_df = with_outcome(parse_lines(stream_table(spark, data_dir, "review_lines")))
    lines = with_hash_split(TermRule.from_tables(spark, data_dir).terms(parsed_df))
    writer = lines.writeStream.format("parquet").partitionBy("outcome")
    run_available_now(
        spark, writer.option("path", f"{output_dir}/lines"), output_dir, "lines"
    )
    stored_df = spark.read.schema(lines.schema).parquet(f"{output_dir}/lines")
    return stored_df.filter(col("outcome") == ACCEPTED).select(
        "line_id", "review_id", "split", "terms"
    )


def stream_term_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain training term and document frequencies in ``term_counts``, so a vocabulary can be built at any time."""
    output_dir = output_dir or new_shared_path(spark, "counts")
    train_df = (
        stream_table(spark, data_dir, "reviews")
        .filter(assign_split() == TRAIN)
        .select("text")
    )
    counts = count_term_frequencies(
        TermRule.from_tables(spark, data_dir).terms(train_df)
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/term_counts",
        "term",
        "term string, term_count bigint, doc_freq bigint",
    )
    run_available_now(
        spark, _create_upsert_writer(counts, table), output_dir, "term_counts"
    )
    return table.read()


def stream_vocabulary_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus: str = SAVED_CORPUS,
) -> DataFrame:
    """Maintain the weekly out-of-vocabulary (OOV) rate against a saved vocabulary in the ``weekly_drift`` table.

    Each review is counted once, in the week it was posted. There is no watermark, so a late review updates its week
    regardless of age.
    """
    output_dir = output_dir or new_shared_path(spark, "drift")
    posted_at = col("posted_at")
    reviews = (
        stream_table(spark, data_dir, "reviews")
        .filter(posted_at.isNotNull())
        .select(
            "review_id",
            date_sub(posted_at.cast("date"), weekday(posted_at.cast("date"))).alias(
                "week_start"
            ),
            (
                col("loaded_at")
                > posted_at + make_dt_interval(hours=lit(LATENESS_THRESHOLD_HOURS))
            ).alias("late"),
            "text",
        )
    )
    vocabulary = WordList(
        read_vocabulary(spark, data_dir, corpus).select(col("term").alias("word"))
    )
    with_oov_df = vocabulary.remove(
        TermRule.from_tables(spark, data_dir).terms(reviews), "terms", "unknown"
    )
    token_counts = with_oov_df.withColumns(
        {"tokens": size("terms"), "unknown": size("unknown")}
    ).drop("terms")
    unknown_tokens = F.sum("unknown")
    weekly_stats = (
        deduplicate_stream(token_counts, "review_id")
        .groupBy("week_start")
        .agg(
            count("*").alias("reviews"),
            count_if("late").alias("late_reviews"),
            F.sum("tokens").alias("tokens"),
            unknown_tokens.alias("unknown_tokens"),
            try_divide(unknown_tokens, F.sum("tokens")).alias("unknown_rate"),
        )
    )
    table = KeyedTable(
        spark, f"{output_dir}/weekly_drift", "week_start", weekly_stats.schema.toDDL()
    )
    run_available_now(
        spark, _create_upsert_writer(weekly_stats, table), output_dir, "weekly_drift"
    )
    return table.read()


def _create_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Create a writer that upserts only the groups changed by each batch. The table skips already committed batches."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
