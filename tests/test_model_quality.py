"""Tests for the likelihoods, variational bounds, perplexities and topic distances of saved models."""

from collections import Counter

import numpy as np
import pytest

from tests import by_hand
from tests.tables import assert_rows_equal, read_rows
from topicloom.plans import model_quality
from topicloom.plans.topic_reports import align_optimizer_topics


def test_map_log_likelihood(spark, data_dir):
    terms, weights = by_hand.load_saved_model(data_dir, "em_10")
    expected = []
    for split in ("train", "test"):
        documents = by_hand.encode_tokens(
            by_hand.select_split(by_hand.load_reviews(data_dir), split, "tokens"), terms
        )
        likelihood = by_hand.log_likelihood(documents, by_hand.normalize(weights))
        num_tokens = sum(map(len, documents))
        expected.append(
            (split, len(documents), num_tokens, likelihood, -likelihood / num_tokens)
        )
    assert_rows_equal(model_quality.map_log_likelihood(spark, data_dir), expected, 1e-7)


def test_variational_bound(spark, data_dir):
    terms, weights = by_hand.load_saved_model(data_dir, "online_10")
    scores = np.exp(by_hand.dirichlet_expectation(weights))
    expected = []
    for split in ("train", "test"):
        documents = by_hand.encode_tokens(
            by_hand.select_split(by_hand.load_reviews(data_dir), split, "tokens"), terms
        )
        bound, num_tokens = 0.0, sum(map(len, documents))
        for document in documents:
            posterior = by_hand.infer_posterior(scores[document], steps=50)
            bound += np.log(
                scores[document] @ np.exp(by_hand.dirichlet_expectation(posterior))
            ).sum()
            bound -= by_hand.dirichlet_kl_divergence(posterior, 0.1)
        likelihood = bound - sum(
            by_hand.dirichlet_kl_divergence(topic, 0.1) for topic in weights.T
        )
        expected.append(
            (split, num_tokens, bound, likelihood, -likelihood / num_tokens)
        )
    assert_rows_equal(
        model_quality.variational_log_perplexity(spark, data_dir), expected, 1e-7
    )


def test_heldout_perplexity_of_every_model(spark, data_dir):
    test_tokens = by_hand.select_split(by_hand.load_reviews(data_dir), "test", "tokens")
    expected = []
    for name in ("em_10", "em_20", "online_10"):
        terms, weights = by_hand.load_saved_model(data_dir, name)
        expected.append(
            (
                name,
                *by_hand.evaluate_document_completion(
                    by_hand.encode_tokens(test_tokens, terms),
                    by_hand.normalize(weights),
                ),
            )
        )
    assert_rows_equal(model_quality.heldout_perplexity(spark, data_dir), expected, 1e-6)


def true_log_perplexity(data_dir: str) -> float:
    terms, weights = by_hand.load_saved_model(data_dir, "em_10")
    probabilities = by_hand.normalize(weights)
    text_counts = Counter(row["text"] for row in read_rows(data_dir, "reviews"))
    documents = by_hand.encode_tokens(map(by_hand.tokens, text_counts), terms)
    frequencies = np.array(list(text_counts.values()))
    likelihoods = [
        by_hand.log_likelihood([document], probabilities) for document in documents
    ]
    return -(frequencies @ likelihoods) / (frequencies @ list(map(len, documents)))


def test_small_corpus_is_scored_without_sampling(spark, awkward):
    row = model_quality.sampled_log_perplexity(spark, awkward).first()
    assert row.documents == len(read_rows(awkward, "reviews"))
    assert row.log_perplexity == pytest.approx(true_log_perplexity(awkward))


def test_sample_is_bounded_deterministic_and_robust_to_duplicates_and_outliers(
    spark, small, data_with
):
    originals = read_rows(small, "reviews")
    rows = [
        row | {"review_id": f"{row['review_id']}-{copy}"}
        for copy in range(5)
        for row in originals
    ]
    rows += [originals[0] | {"review_id": "copied", "text": "kitten " * 30}] * 7500
    rows += [originals[0] | {"review_id": "giant", "text": "violin " * 100_000}]
    data_dir = data_with(reviews=rows)
    row = model_quality.sampled_log_perplexity(spark, data_dir).first()
    assert row.documents == len(rows)
    assert 1000 < row.sampled_documents <= 5000
    assert row.log_perplexity == pytest.approx(true_log_perplexity(data_dir), rel=0.02)
    assert_rows_equal(
        model_quality.sampled_log_perplexity(spark, data_with(reviews=rows[::-1])),
        [tuple(row)],
    )


def test_topic_alignment_minimizes_total_hellinger_distance(spark, small):
    em, online = (
        np.sqrt(by_hand.normalize(by_hand.load_saved_model(small, name)[1])).T
        for name in ("em_10", "online_10")
    )
    distances = [
        [np.linalg.norm(left - right) / np.sqrt(2) for right in online] for left in em
    ]
    best_by_subset = {frozenset(): (0.0, ())}
    for row in distances:
        candidates = sorted(
            (cost + row[column], (*assigned, column))
            for cost, assigned in best_by_subset.values()
            for column in set(range(10)).difference(assigned)
        )
        best_by_subset = {
            frozenset(assigned): (cost, assigned)
            for cost, assigned in reversed(candidates)
        }
    [(_, assignment)] = best_by_subset.values()
    expected = [
        (left, right, distances[left][right], assignment[left] == right)
        for left, right in np.ndindex(10, 10)
    ]
    assert_rows_equal(align_optimizer_topics(spark, small), expected)
