"""Tests for topic mixtures inferred from a saved model and the reports built on them."""

from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tests import by_hand
from tests.awkward_rows import REVIEWS
from tests.tables import assert_rows_equal
from topicloom.plans import mix_reports
from topicloom.streaming.topics import stream_topic_scoring

TOLERANCE = 1e-5


@cache
def mixed_reviews(data_dir: str) -> list[dict]:
    terms, weights = by_hand.load_saved_model(data_dir, "em_10")
    probabilities = by_hand.normalize(weights)
    reviews = by_hand.load_reviews(data_dir, distinct=True)
    documents = by_hand.encode_tokens((review["tokens"] for review in reviews), terms)
    return [
        review
        | {
            "length": len(document),
            "mix": by_hand.estimate_map_mixture(probabilities[document]),
        }
        for review, document in zip(reviews, documents)
    ]


def get_nonempty_reviews(data_dir: str) -> list[dict]:
    return [review for review in mixed_reviews(data_dir) if review["length"]]


def test_infers_map_mixture_for_each_distinct_review(spark, data_dir, tmp_path):
    expected = [
        (review["review_id"], topic, review["length"], share)
        for review in mixed_reviews(data_dir)
        for topic, share in enumerate(review["mix"])
    ]
    assert_rows_equal(
        mix_reports.review_topic_mix(spark, data_dir, str(tmp_path)),
        expected,
        TOLERANCE,
    )
    assert spark.read.parquet(f"{tmp_path}/mixes").count() == len(
        mixed_reviews(data_dir)
    )


def test_top_reviews_are_ranked_by_topic_share(spark, data_dir):
    reviews_by_id = {
        review["review_id"]: review for review in get_nonempty_reviews(data_dir)
    }
    shares_desc = -np.sort(
        [-review["mix"] for review in reviews_by_id.values()], axis=0
    )
    rows = mix_reports.topic_top_reviews(spark, data_dir).collect()
    assert (
        len(rows)
        == len({(row.topic, row.review_id) for row in rows})
        == len({row[:2] for row in rows})
        == 100
    )
    for row in rows:
        assert row.share == pytest.approx(
            shares_desc[row.rank - 1, row.topic], rel=TOLERANCE
        )
        assert row.share == pytest.approx(
            reviews_by_id[row.review_id]["mix"][row.topic], rel=TOLERANCE
        )
        assert row.tokens == reviews_by_id[row.review_id]["length"]


def test_monthly_shares(spark, data_dir):
    mixes_by_month = defaultdict(list)
    for review in get_nonempty_reviews(data_dir):
        mixes_by_month[
            f"{review['posted_at']:%Y-%m}" if review["posted_at"] else "unknown"
        ].append(review["mix"])
    expected = [
        (month, topic, len(mixes), share)
        for month, mixes in mixes_by_month.items()
        for topic, share in enumerate(np.mean(mixes, axis=0))
    ]
    assert_rows_equal(
        mix_reports.topic_share_by_month(spark, data_dir), expected, TOLERANCE
    )


def test_business_profiles(spark, data_dir):
    mixes_by_business = defaultdict(list)
    for review in get_nonempty_reviews(data_dir):
        mixes_by_business[review["business_id"]].append(review["mix"])
    mixes_by_business.pop(None, None)
    overall_shares = np.concatenate(list(mixes_by_business.values())).mean(axis=0)
    expected = [
        (business_id, topic, len(mixes), share, share / overall_shares[topic])
        for business_id, mixes in mixes_by_business.items()
        for topic, share in enumerate(np.mean(mixes, axis=0))
    ]
    assert_rows_equal(
        mix_reports.business_topic_profile(spark, data_dir), expected, TOLERANCE
    )


def test_star_ratings(spark, data_dir):
    rated = [
        review
        for review in get_nonempty_reviews(data_dir)
        if review["stars"] in range(1, 6)
    ]
    stars = np.array([review["stars"] for review in rated])
    mixes = np.array([review["mix"] for review in rated])
    weights = mixes.sum(axis=0)
    expected = zip(
        range(10), weights, stars @ mixes / weights, (stars <= 2) @ mixes / weights
    )
    assert_rows_equal(
        mix_reports.topic_star_ratings(spark, data_dir), expected, TOLERANCE
    )


def test_estimated_prior_maximizes_likelihood(spark, data_dir):
    mixes = np.array([review["mix"] for review in get_nonempty_reviews(data_dir)])
    _, mean_shares, alpha = np.array(
        sorted(mix_reports.estimate_topic_prior(spark, data_dir).collect())
    ).T
    assert mean_shares == pytest.approx(mixes.mean(axis=0), rel=TOLERANCE)
    assert by_hand.dirichlet_expectation(alpha) == pytest.approx(
        np.log(mixes).mean(axis=0), rel=TOLERANCE
    )


def test_estimated_prior_is_null_for_identical_mixtures(spark, data_with):
    same_text_reviews = [review | {"text": "kitten puppy"} for review in REVIEWS]
    prior_df = mix_reports.estimate_topic_prior(
        spark, data_with(reviews=same_text_reviews)
    )
    assert [row.alpha for row in prior_df.collect()] == [None] * 10


def test_stream_labels_each_review_with_dominant_topic(spark, data_dir):
    expected = [
        (
            (
                review["review_id"],
                review["length"],
                int(review["mix"].argmax()),
                review["mix"].max(),
            )
            if review["length"]
            else (review["review_id"], 0, None, None)
        )
        for review in mixed_reviews(data_dir)
    ]
    assert_rows_equal(stream_topic_scoring(spark, data_dir), expected, TOLERANCE)
