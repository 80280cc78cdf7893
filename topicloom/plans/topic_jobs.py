"""Production and evaluation jobs that run on the review exports and parameter files archived in a data directory.

Each job exports the archived review lines and its parameters to files, then passes them to the same ``TopicJob``
that the CLI runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicloom.cluster import new_shared_path
from topicloom.operators.terms import TermRule
from topicloom.plans.features import Features
from topicloom.plans.sweep import TopicJob
from topicloom.settings import EM, ONLINE
from topicloom.sources.param_files import (
    FINAL_FILES,
    TUNING_FILES,
    checked_runs,
    export_file,
)
from topicloom.sources.review_json import read_export, write_export
from topicloom.sources.tables import records_to_df, read_table

_TOPIC_COLUMNS = (
    "run_id",
    "topic",
    "vocab_size",
    "term_indices",
    "term_weights",
    "term_words",
)
_EVALUATION_SCHEMA = (
    "run_id int, optimizer string, alpha double, beta double, k int, iterations int, vocab_size int, "
    "train_tokens bigint, test_tokens bigint, train_log_likelihood double, train_log_perplexity double, "
    "test_log_likelihood double, test_log_perplexity double"
)


def em_topic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the production EM job with the final hyperparameters and return each topic's top terms."""
    job = build_archived_job(spark, data_dir, output_dir, EM, FINAL_FILES[EM])
    return job.topics(job.run()).select(*_TOPIC_COLUMNS)


def online_topic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the production online-optimizer job with the final hyperparameters and return each topic's top terms."""
    job = build_archived_job(spark, data_dir, output_dir, ONLINE, FINAL_FILES[ONLINE])
    return job.topics(job.run()).select(*_TOPIC_COLUMNS)


def em_evaluation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each configuration in the EM tuning file and record train and test likelihood and perplexity."""
    job = build_archived_job(
        spark, data_dir, output_dir, EM, TUNING_FILES[EM], evaluate=True
    )
    return records_to_df(spark, job.run(), _EVALUATION_SCHEMA)


def online_evaluation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each configuration in the online tuning file and record train and test likelihood bounds and perplexity."""
    job = build_archived_job(
        spark, data_dir, output_dir, ONLINE, TUNING_FILES[ONLINE], evaluate=True
    )
    return records_to_df(spark, job.run(), _EVALUATION_SCHEMA)


def prepare_count_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save a vocabulary and train and test count vectors from the review exports, for reuse across fits."""
    output_dir = output_dir or new_shared_path(spark, "features")
    export_path = write_export(
        read_table(spark, data_dir, "review_lines"), output_dir, numbered=True
    )
    lines = read_export(spark, export_path, numbered=True)
    features = Features.prepare(
        lines, TermRule.from_tables(spark, data_dir), output_dir
    )
    vocab_size = lit(len(features.vocabulary)).alias("vocab_size")
    return features.vectors.select(
        "line_id", "review_id", "split", vocab_size, "term_indices", "term_counts"
    )


def build_archived_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    optimizer: str,
    file_name: str,
    evaluate: bool = False,
) -> TopicJob:
    """Validate one file from the ``param_files`` table and build a ``TopicJob`` that runs it on ``review_lines``."""
    output_dir = output_dir or new_shared_path(spark, "job")
    param_files = read_table(spark, data_dir, "param_files")
    checked_runs(param_files, file_name)
    params_path = export_file(param_files, file_name, output_dir)
    data_path = write_export(read_table(spark, data_dir, "review_lines"), output_dir)
    stats_path = f"{output_dir}/statistics.csv"
    rule = TermRule.from_tables(spark, data_dir)
    return TopicJob(
        spark, optimizer, data_path, stats_path, output_dir, params_path, rule, evaluate
    )
