"""Tests that sketch-based estimates stay within their documented error bounds."""

from itertools import product

import numpy as np

from tests import by_hand
from topicloom.plans import corpus_reports


def test_approx_vocabulary_size_within_error_bounds(spark, data_dir):
    reviews = by_hand.load_reviews(data_dir)
    rows = sorted(corpus_reports.approx_vocabulary_size(spark, data_dir).collect())
    assert [row.size for row in rows] == [1, 2, 3, 4, 5]
    for row in rows:
        texts = [review["terms"] for review in reviews if review["size"] <= row.size]
        term_counts = by_hand.vocabulary(texts)
        assert (row.documents, row.tokens, row.over_limit) == (
            len(texts),
            sum(term_counts.values()),
            False,
        )
        assert abs(row.approx_terms - len(term_counts)) <= max(
            2, 0.05 * len(term_counts)
        )


def test_approx_frequent_terms_within_error_bounds(spark, data_dir):
    term_counts = by_hand.vocabulary(
        review["terms"] for review in by_hand.load_reviews(data_dir)
    )
    total_tokens = sum(term_counts.values())
    rows = corpus_reports.approx_frequent_terms(spark, data_dir).collect()
    reported_terms = {row.term for row in rows}
    assert len(reported_terms) == len(rows)
    assert reported_terms >= {
        term for term, count in term_counts.items() if count >= 0.002 * total_tokens
    }
    for row in rows:
        assert (
            row.total_tokens == total_tokens
            and term_counts[row.term] >= 0.001 * total_tokens
        )
        assert abs(row.approx_count - term_counts[row.term]) <= 0.001 * total_tokens


def test_approx_length_quantiles_within_error_bounds(spark, data_dir):
    reviews = by_hand.load_reviews(data_dir)
    rows = sorted(corpus_reports.approx_document_lengths(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        product(("test", "train"), (10, 50, 90, 99))
    )
    for row in rows:
        lengths = np.array(
            [len(terms) for terms in by_hand.select_split(reviews, row.split)]
        )
        assert row.documents == len(lengths) and row.approx_length in lengths
        assert (lengths < row.approx_length).mean() <= row.percentile / 100 + 0.005
        assert (lengths <= row.approx_length).mean() >= row.percentile / 100 - 0.005
