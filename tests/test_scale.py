"""Scalability tests: physical plans, broadcast size limits and code paths that only run on large data."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.tables import assert_matches_sql
from topicloom import cluster
from topicloom.functions.text import ASCII_TOKEN_PATTERN
from topicloom.operators import overlaps, topic_history
from topicloom.operators.upserts import deduplicate_by_key
from topicloom.plans import (
    corpus_reports,
    loading,
    loading_sql,
    mix_reports,
    model_quality,
    run_reports,
    run_reports_sql,
    text_preparation,
    topic_reports,
    topic_reports_sql,
    vocabularies,
)
from topicloom.sources.tables import read_table


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables: many input splits and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        500_000 // spark.sparkContext.defaultParallelism,
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "shuffles", "columns"),
    [
        (text_preparation.tokenize_reviews, 0, "review_id,text"),
        (text_preparation.remove_stop_words, 0, "review_id,text"),
        (text_preparation.keep_nouns, 0, "review_id,text"),
        (text_preparation.default_noun_filter, 0, "review_id,text"),
        (text_preparation.tag_review_nouns, 0, "review_id,text"),
        (text_preparation.preprocessing_funnel, 2, "review_id,text"),
        (vocabularies.doc_term_counts, 1, "review_id,text"),
        (corpus_reports.approx_vocabulary_size, 2, "review_id,text"),
        (corpus_reports.approx_frequent_terms, 2, "text"),
        (corpus_reports.approx_document_lengths, 2, "review_id,text"),
        (model_quality.map_log_likelihood, 1, "review_id,text"),
        (model_quality.variational_log_perplexity, 1, "review_id,text"),
        (mix_reports.topic_star_ratings, 2, "review_id,stars,text"),
        (mix_reports.topic_share_by_month, 2, "review_id,text,posted_at"),
    ],
)
def test_text_is_tokenized_once_and_never_shuffled(
    large, small, job, shuffles, columns
):
    plan = get_executed_plan(job(large, small))
    downstream, upstream = plan.split("lower(")
    assert plan.count(ASCII_TOKEN_PATTERN) <= 1
    assert downstream.count("Exchange") == shuffles and "Exchange" not in upstream
    assert (
        re.sub(r"#\d+", "", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
        == columns
    )


def test_decode_term_indices_shuffles_once(large, small):
    assert (
        get_executed_plan(run_reports.decode_term_indices(large, small)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_topic_mentions_does_not_shuffle_by_word(large, small):
    plan = get_executed_plan(run_reports.sql_topic_mentions(large, small))
    assert "SortMergeJoin" not in plan and "hashpartitioning(word" not in plan


def test_filters_are_pushed_down(large, small):
    assert "GreaterThanOrEqual(stars,1)" in get_executed_plan(
        mix_reports.topic_star_ratings(large, small)
    )


@pytest.mark.parametrize("job", [mix_reports.topic_top_reviews, run_reports.best_runs])
def test_top_n_applies_partial_limit_before_shuffle(large, small, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(job(large, small))
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (run_reports.decode_term_indices, run_reports_sql.DECODE_TERM_INDICES),
        (topic_reports.topic_coherence, topic_reports_sql.TOPIC_COHERENCE),
        (loading.upsert_reviews, loading_sql.UPSERT_REVIEWS),
    ],
    ids=["decoding", "coherence", "upsert"],
)
def test_falls_back_to_shuffle_join_above_broadcast_limit(
    large, tiny, monkeypatch, job, sql
):
    monkeypatch.setattr(cluster, "MAX_JOIN_BROADCAST_BYTES", 10)
    result = job(large, tiny)
    assert "Broadcast" not in get_executed_plan(result)
    assert_matches_sql(result, sql, tiny)


@pytest.mark.parametrize("rare_lists", [0, 2])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (run_reports.topic_diversity, run_reports_sql.TOPIC_DIVERSITY),
        (run_reports.topic_stability, run_reports_sql.TOPIC_STABILITY),
    ],
    ids=["diversity", "stability"],
)
def test_overlaps_are_independent_of_rare_term_threshold(
    spark, data_dir, monkeypatch, job, sql, rare_lists
):
    monkeypatch.setattr(overlaps, "MAX_RARE_LISTS", rare_lists)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_skewed_term_does_not_generate_all_topic_pairs(spark):
    # Every topic contains term 0 and shares one other term with the next topic.
    indices_expr = "CAST(array_prepend(sequence(18 * id + 1, 18 * id + 19), 0) AS ARRAY<INT>) AS term_indices"
    topics_df = spark.range(5000).selectExpr(
        "1L AS run_id", "CAST(id AS INT) AS topic", indices_expr
    )
    assert (
        overlaps.generate_candidate_pairs(
            topics_df.withColumnRenamed("term_indices", "members"), "run_id"
        ).count()
        < 25 * 5000
    )
    assert topic_history.compute_topic_diversity(topics_df).first().max_overlap == 2


def test_sampled_perplexity_scans_once_and_does_not_shuffle_by_text(large, small):
    plan = get_executed_plan(model_quality.sampled_log_perplexity(large, small))
    assert plan.count("FileScan") == 1 and not re.search(
        r"hashpartitioning\([^)]*text", plan
    )


def test_deduplication_shuffles_only_duplicate_keys(large, small):
    plan = get_executed_plan(
        deduplicate_by_key(
            read_table(large, small, "reviews").select("review_id", "text"), "review_id"
        )
    )
    unique_plan, duplicate_plan = plan.split("Exchange hashpartitioning")
    assert "LeftAnti" in unique_plan and "LeftSemi" in duplicate_plan


def test_topic_stability_finds_previous_run_across_partitions(large, data_dir):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(
        run_reports.topic_stability(large, data_dir),
        run_reports_sql.TOPIC_STABILITY,
        data_dir,
    )


def test_broadcast_array_rejects_oversized_array(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_ARRAY_BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="too much to broadcast"):
        cluster.broadcast_array(spark, np.zeros(100))


def test_shared_paths_are_under_checkpoint_dir(spark):
    assert cluster.new_shared_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_non_local_master_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
