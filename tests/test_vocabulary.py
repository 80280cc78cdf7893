"""Tests for vocabulary ranking, size limits, extension and document encoding."""

import math

import pyarrow as pa
import pytest

from tests.awkward_rows import REVIEWS
from tests.tables import assert_rows_equal
from topicloom.operators import corpus_profiles, vocabulary
from topicloom.operators.vectors import count_document_terms
from topicloom.plans import vocabularies
from topicloom.sources.tables import records_to_df


@pytest.fixture(scope="module")
def documents(spark):
    split_by_text = {
        "bacc": "train",
        "dab": "train",
        "zyc": "train",
        "": "train",
        "ccy": "test",
        "qy": "test",
    }
    rows = (
        {"review_id": text, "terms": list(text), "split": split}
        for text, split in split_by_text.items()
    )
    return records_to_df(
        spark, rows, "review_id string, terms array<string>, split string"
    )


@pytest.mark.parametrize("ranked_at_once", [100, 2])
@pytest.mark.parametrize("limit", [0, 2, 4, 9])
def test_breaks_ties_in_byte_order_including_at_limit(
    documents, monkeypatch, limit, ranked_at_once
):
    monkeypatch.setattr(vocabulary, "MAX_RANKED_TERMS", ranked_at_once)
    ranked_df = vocabulary.build_vocabulary(
        documents.filter("split = 'train'").repartition(3), limit
    )
    full_vocabulary = [
        (0, "c", 3, 2),
        (1, "a", 2, 2),
        (2, "b", 2, 2),
        (3, "d", 1, 1),
        (4, "y", 1, 1),
        (5, "z", 1, 1),
    ]
    assert_rows_equal(ranked_df, full_vocabulary[:limit])


def test_extend_vocabulary_respects_limit(spark, documents):
    saved_vocabulary = spark.createDataFrame(
        [(0, "old"), (1, "b")], "term_index int, term string"
    )
    expected = [
        (0, "old", 0, False),
        (1, "b", 2, False),
        (2, "c", 5, True),
        (3, "y", 3, True),
    ]
    assert_rows_equal(
        vocabulary.extend_vocabulary(saved_vocabulary, documents, limit=4), expected
    )


def test_extend_vocabulary_preserves_indices_and_appends_only_new_terms(
    spark, awkward, data_with, tmp_path
):
    initial_rows = vocabularies.extend_vocabulary(
        spark, awkward, str(tmp_path)
    ).collect()
    assert_rows_equal(
        vocabularies.extend_vocabulary(spark, awkward, str(tmp_path)),
        [(*row[:3], False) for row in initial_rows],
    )
    new_data_dir = data_with(reviews=[REVIEWS[0] | {"text": "newcomer"}])
    expected = [(*row[:2], 0, False) for row in initial_rows] + [
        (len(initial_rows), "newcomer", 1, True)
    ]
    assert_rows_equal(
        vocabularies.extend_vocabulary(spark, new_data_dir, str(tmp_path)), expected
    )


def test_coverage_counts_documents_emptied_by_vocabulary_limit(documents):
    assert_rows_equal(
        corpus_profiles.compute_vocabulary_coverage(documents, [1, 9]),
        [(1, 1, 3, 2, 0.4, 1), (9, 6, 10, 4, 0.8, 0)],
    )


def test_unigram_perplexity_ignores_out_of_vocabulary_terms(documents):
    test_df = corpus_profiles.compute_unigram_perplexity(documents, limit=2).filter(
        "split = 'test'"
    )
    assert_rows_equal(
        test_df, [("test", 2, 3, 2 * math.log(0.6), -math.log(0.6), 1 / 0.6)]
    )


def test_document_term_counts_use_saved_indices(documents):
    saved_vocabulary = pa.table({"term_index": [4, 9], "term": ["y", "c"]})
    expected = [
        ("bacc", 9, 2),
        ("zyc", 4, 1),
        ("zyc", 9, 1),
        ("ccy", 4, 1),
        ("ccy", 9, 2),
        ("qy", 4, 1),
    ]
    assert_rows_equal(
        count_document_terms(documents.union(documents), saved_vocabulary), expected
    )


def test_fit_vocabulary_rejects_too_many_terms(documents, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_VOCABULARY_TERMS", 3)
    with pytest.raises(ValueError, match="at most 3 terms"):
        vocabulary.fit_vocabulary(documents)
