"""Tests for a corpus with no terms: reports return empty or zero results, and topic jobs raise a clear error."""

import pytest

from tests.awkward_rows import REVIEWS
from tests.tables import assert_matches_sql, assert_rows_equal
from topicloom.plans import (
    corpus_reports,
    corpus_reports_sql,
    mix_reports,
    text_preparation,
    text_preparation_sql,
    topic_jobs,
    topic_reports,
    topic_reports_sql,
    vocabularies,
    vocabularies_sql,
)


@pytest.fixture(scope="module", params=[0, 4], ids=["no reviews", "no text"])
def barren(data_with, request) -> str:
    return data_with(
        reviews=[review | {"text": None} for review in REVIEWS[: request.param]]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (corpus_reports.write_corpus_sizes, corpus_reports_sql.WRITE_CORPUS_SIZES),
        (corpus_reports.corpus_size_profile, corpus_reports_sql.CORPUS_SIZE_PROFILE),
        (
            text_preparation.preprocessing_funnel,
            text_preparation_sql.PREPROCESSING_FUNNEL,
        ),
        (topic_reports.topic_coherence, topic_reports_sql.TOPIC_COHERENCE),
        (
            vocabularies.unigram_baseline_perplexity,
            vocabularies_sql.UNIGRAM_BASELINE_PERPLEXITY,
        ),
    ],
    ids=["sizes", "profile", "funnel", "coherence", "baseline"],
)
def test_fixed_row_reports_match_sql_on_empty_corpus(spark, barren, job, sql):
    assert_matches_sql(job(spark, barren), sql, barren)


@pytest.mark.parametrize(
    "job", [corpus_reports.approx_frequent_terms, mix_reports.estimate_topic_prior]
)
def test_variable_row_reports_return_no_rows_on_empty_corpus(spark, barren, job):
    assert_rows_equal(job(spark, barren), [])


def test_topic_job_raises_when_corpus_has_no_terms(spark, data_with):
    with pytest.raises(ValueError, match="no train document has any terms"):
        topic_jobs.em_topic_job(
            spark, data_with(review_lines=[(1, "export.json", "not JSON")])
        )
