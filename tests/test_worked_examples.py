"""Tests that compare reports on a small synthetic dataset with hand-computed results."""

from math import log, nan

import pytest

from tests.tables import assert_rows_equal
from topicloom.plans import (
    corpus_reports,
    run_reports,
    text_preparation,
    topic_reports,
    vocabularies,
)

# By ID hash, "a", "b" and "c" enter the train split at corpus sizes 4, 3 and 1; "l" enters the test split at size 4.
REVIEWS = [
    ("a", "Pizza, pizza with great crust"),
    ("b", "Pizza oven"),
    ("b", "Pizza oven"),
    ("c", None),
    ("l", "with great salad"),
]
# (run_id, optimizer, iterations, fit seconds, evaluation seconds, test log perplexity), all with k=2 on one corpus.
RUNS = [
    (1, "EM", 10, 30, 4, 8.0),
    (1, "EM", 10, 30, 4, 8.0),
    (2, "EM", 10, -50, None, 7.0),
    (3, "EM", 20, 70, -6, 6.0),
    (4, "Online", 10, 20, None, 7.5),
    (5, "Online", 20, None, 9, nan),
]
TOPIC_TERM_ROWS = [
    (1, 0, [0, 1, 2], [0.3, 0.2, 0.1]),
    (1, 0, [0, 1, 2], [0.3, 0.2, 0.1]),
    (1, 1, [2, 3], [0.1, 0.2]),
    (2, 1, [3, 2, 2, 9], [0.4, 0.3, 0.2, 0.1]),
]
EXPECTED = {
    run_reports.compare_optimizers: [
        ("1G", 2, 10, 2, 1, 40.0, 20.0, 7.0, 7.5, 0.5, "Online", "EM"),
        ("1G", 2, 20, 1, 1, 70.0, None, 6.0, None, None, None, None),
    ],
    run_reports.best_runs: [
        ("1G", "EM", 1, 3, 1.5, 1.1, 2, 20, 70, 6.0),
        ("1G", "EM", 2, 2, 1.5, 1.1, 2, 10, 50, 7.0),
        ("1G", "EM", 3, 1, 1.5, 1.1, 2, 10, 30, 8.0),
        ("1G", "Online", 1, 4, 1.5, 1.1, 2, 10, 20, 7.5),
    ],
    run_reports.convergence_points: [
        ("1G", "EM", 2, 10, 2, 7.5, 40.0, None, 20),
        ("1G", "EM", 2, 20, 1, 6.0, 70.0, 0.8, 20),
        ("1G", "Online", 2, 10, 1, 7.5, 20.0, None, 10),
    ],
    run_reports.time_per_iteration: [
        ("1G", "EM", 2, 3, 3.0, 10.0, 5.0),
        ("1G", "Online", 2, 1, None, None, None),
    ],
    run_reports.time_quality_frontier: [
        (4, "1G", "Online", 2, 10, 20, 7.5),
        (2, "1G", "EM", 2, 10, 50, 7.0),
        (3, "1G", "EM", 2, 20, 70, 6.0),
    ],
    run_reports.check_topic_output: [
        (1, 2, 1, 2, 0, 2, 1, 0, False),
        (2, 1, 0, 2, 1, 1, 0, 1, False),
    ],
    run_reports.decode_term_indices: [
        (1, 0, ["pizza", "crust", "oven"], 0, "pizza crust oven"),
        (1, 1, ["oven", "great"], 0, "oven great"),
        (2, 1, ["great", "oven", "oven", None], 1, "great oven oven"),
    ],
    run_reports.sql_topic_mentions: [
        (1, 0, ["pizza", "crust", "oven"], 5, 0),
        (1, 1, ["oven", "great"], 1, 1),
        (2, 1, ["great", "oven", "oven", None], 1, 1),
    ],
    run_reports.topic_diversity: [(1, 2, 5, 4, 0.8, 1), (2, 1, 3, 3, 1.0, None)],
    run_reports.topic_stability: [
        (1, 0, None, None, None),
        (1, 1, None, None, None),
        (2, 1, 1, 1, 2 / 3),
    ],
    run_reports.generic_topic_terms: [
        ("1G", "pizza", 1, 1, 1 / 3, 1.0),
        ("1G", "crust", 1, 1, 1 / 3, 2.0),
        ("1G", "oven", 3, 2, 1.0, 2.0),
        ("1G", "great", 2, 2, 2 / 3, 1.5),
    ],
    # Of five documents, three contain "pizza", two of those also contain "oven", and none contain "sushi".
    topic_reports.topic_coherence: [
        (
            "m",
            0,
            log(3 / 3) + log(1 / 3) + log(1 / 2),
            (log(5 / 3) / log(5 / 2) - 2) / 3,
            1,
        )
    ],
    topic_reports.distinctive_topic_terms: [
        ("m", 0, 1, "oven", 2, log(0.4) - 0.4 * log(2 / 6)),
        ("m", 0, 2, "pizza", 4, log(0.5) - 0.4 * log(4 / 6)),
    ],
    text_preparation.noun_rule_accuracy: [
        ("listed", 1, 0, 1, 1, 1.0, 0.5),
        ("unlisted", 1, 1, 0, 0, 0.5, 1.0),
        ("all", 2, 1, 1, 1, 2 / 3, 2 / 3),
    ],
    text_preparation.preprocessing_funnel: [
        ("train", "tokens", 4, 3, 9, 5, 5),
        ("train", "no_stop_words", 4, 3, 8, 4, 4),
        ("train", "nouns", 4, 3, 7, 3, 3),
        ("test", "tokens", 1, 1, 3, 3, 3),
        ("test", "no_stop_words", 1, 1, 2, 2, 2),
        ("test", "nouns", 1, 1, 1, 1, 1),
    ],
    corpus_reports.corpus_size_profile: [
        (1, 1, 1, 0, 0, 0),
        (2, 1, 1, 0, 0, 0),
        (3, 3, 3, 4, 2, 2),
        (4, 5, 4, 7, 3, 3),
        (5, 5, 4, 7, 3, 3),
    ],
}


@pytest.fixture(scope="module")
def worked(data_with) -> str:
    words = "Great pizza with salad tasted great".split()
    tags = "JJ NN IN NN VBD NNP".split()
    return data_with(
        reviews=[{"review_id": review_id, "text": text} for review_id, text in REVIEWS],
        stop_words=[("with",)],
        word_tags=[("great", "JJ"), ("pizza", "NN")],
        tagged_sentences=[(1, words, tags), (2, words, None)],
        vocabularies=[
            ("1G", index, term)
            for index, term in enumerate(["pizza", "crust", "oven", "great"])
        ],
        model_terms=[
            ("m", 0, "pizza", [5.0]),
            ("m", 1, "oven", [4.0]),
            ("m", 2, "sushi", [1.0]),
        ],
        run_stats=[
            (
                run_id,
                "1G",
                optimizer,
                1.5,
                1.1,
                2,
                iterations,
                4,
                fit_seconds,
                eval_seconds,
                None,
                log_perplexity,
            )
            for run_id, optimizer, iterations, fit_seconds, eval_seconds, log_perplexity in RUNS
        ],
        run_topics=[(run_id, "1G", *rest) for run_id, *rest in TOPIC_TERM_ROWS],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, worked, job):
    assert_rows_equal(job(spark, worked), EXPECTED[job])


def test_document_frequency_bounds(spark, worked):
    # Of four training documents, "crust" appears in one and "pizza" in three.
    assert_rows_equal(
        vocabularies.bounded_vocabulary(
            spark, worked, min_doc_freq=2, max_doc_percent=50
        ),
        [(0, "oven", 2, 2)],
    )
