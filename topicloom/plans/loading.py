"""Load raw exports, parameter files and statistics into typed tables, and export the statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.cluster import new_shared_path
from topicloom.operators.run_history import clean_runs
from topicloom.operators.upserts import (
    corpus_table,
    statistics_table,
    deduplicate_by_key,
)
from topicloom.sources import param_files, review_json, stats_csv
from topicloom.sources.tables import read_table, read_texts, write_table


def read_review_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw review lines into a table, quarantine invalid ones, and report every line's status."""
    lines = read_texts(spark, data_dir, "review_lines")
    stored = review_json.load_lines(
        lines, output_dir or new_shared_path(spark, "reviews")
    )
    return stored.select("line_id", "status", "review_id", "text")


def upsert_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export lines into the stored corpus: insert new reviews and update edited ones."""
    output_dir = output_dir or new_shared_path(spark, "reviews")
    corpus = corpus_table(spark, f"{output_dir}/corpus")
    corpus.start_with(
        deduplicate_by_key(
            read_table(spark, data_dir, "reviews").select("review_id", "text"),
            "review_id",
        )
    )
    corpus.merge(
        review_json.load_documents(
            read_texts(spark, data_dir, "review_lines"), output_dir
        )
    )
    return corpus.read()


def load_param_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all parameter files into one typed table of runs. Files with no runs are listed in ``files_without_runs``."""
    files = read_table(spark, data_dir, "param_files")
    write_table(
        param_files.files_without_runs(files),
        output_dir or new_shared_path(spark, "grid"),
        "files_without_runs",
    )
    return param_files.parse_grid(files)


def validate_param_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each parameter file, so that invalid files are caught before cluster time is spent on them."""
    return param_files.judge_files(read_table(spark, data_dir, "param_files"))


def read_stats_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the statistics files of all builds into one typed table. Lines that are not records go to ``quarantine``."""
    stats_files = read_table(spark, data_dir, "stats_files")
    return stats_csv.load_records(
        stats_files, output_dir or new_shared_path(spark, "statistics")
    )


def upsert_run_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the statistics files into one persistent table, keeping the latest record for each run."""
    output_dir = output_dir or new_shared_path(spark, "statistics")
    stat_columns = [
        "corpus",
        "optimizer",
        "k",
        "iterations",
        "fit_seconds",
        "test_log_perplexity",
    ]
    statistics = statistics_table(spark, f"{output_dir}/statistics")
    statistics.start_with(
        clean_runs(read_table(spark, data_dir, "run_stats"), *stat_columns)
    )
    statistics.merge(
        read_stats_csv(spark, data_dir, output_dir).select(
            "run_id", "file_id", "line_no", *stat_columns
        )
    )
    return statistics.read().drop("line_no")


def export_run_stats_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus: str | None = None,
) -> DataFrame:
    """Export the run statistics as CSV, partitioned by corpus, and return the full exported dataset.

    If ``corpus`` is given, only that partition is overwritten.
    """
    output_dir = output_dir or new_shared_path(spark, "statistics")
    runs = clean_runs(read_table(spark, data_dir, "run_stats"))
    stats_csv.export_runs(
        runs if corpus is None else runs.filter(col("corpus") == corpus), output_dir
    )
    return stats_csv.read_exported_runs(spark, output_dir)
