"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pytest

from tests import by_hand
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.tables import assert_rows_equal, read_rows, write_rows
from topicloom.model import TopicModel
from topicloom.sources.keyed_table import KeyedTable
from topicloom.streaming import corpus, topics
from topicloom.streaming.running import STATE_STORE_CONFIG


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to force a replay, simulating a crash between a batch's write and commit."""
    [commits_dir] = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (corpus.stream_review_ingest, "review_lines"),
        (corpus.stream_term_counts, "reviews"),
        (corpus.stream_vocabulary_drift, "reviews"),
        (topics.stream_topic_scoring, "reviews"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_replay(
    spark, awkward, data_with, tmp_path, job, table
):
    rows = EDGE_CASE_TABLES[table]
    data_dir = data_with(**{table: rows[2::3]})
    job(spark, data_dir, str(tmp_path))
    write_rows(data_dir, table, rows[1::3])
    job(spark, data_dir, str(tmp_path))
    delete_last_commit(tmp_path)
    write_rows(data_dir, table, rows[0::3])
    assert_rows_equal(
        job(spark, data_dir, str(tmp_path)), map(tuple, job(spark, awkward).collect())
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_batch_is_reprocessed_after_failed_upsert(
    spark, awkward, tmp_path, monkeypatch
):
    def failing_upsert(table, rows, version):
        rows.collect()
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up failure"
    ):
        patched.setattr(KeyedTable, "upsert", failing_upsert)
        corpus.stream_term_counts(spark, awkward, str(tmp_path))
    counts = corpus.stream_term_counts(spark, awkward, str(tmp_path)).drop("doc_freq")
    assert_rows_equal(
        counts,
        by_hand.vocabulary(
            by_hand.select_split(by_hand.load_reviews(awkward), "train")
        ).items(),
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus.stream_review_ingest,
        corpus.stream_term_counts,
        topics.stream_online_topics,
    ],
)
def test_sink_rejects_stream_with_new_checkpoint(spark, data_with, tmp_path, job):
    data_dir = data_with(reviews=EDGE_CASE_TABLES["reviews"][:2])
    job(spark, data_dir, str(tmp_path))
    (tmp_path / "checkpoints").rename(tmp_path / "lost_checkpoints")
    with pytest.raises(ValueError, match="another checkpoint"):
        job(spark, data_dir, str(tmp_path))


def test_streams_support_large_lexicon(spark, large_lexicon):
    reviews = by_hand.load_reviews(large_lexicon)
    exported = by_hand.load_exported_reviews(large_lexicon)
    ingested = corpus.stream_review_ingest(spark, large_lexicon).select(
        "review_id", "terms"
    )
    assert_rows_equal(
        ingested, [(review["review_id"], review["terms"]) for review in exported]
    )
    counts = corpus.stream_term_counts(spark, large_lexicon).drop("doc_freq")
    assert_rows_equal(
        counts, by_hand.vocabulary(by_hand.select_split(reviews, "train")).items()
    )
    dated_reviews = [
        review
        for review in by_hand.load_reviews(large_lexicon, distinct=True)
        if review["posted_at"]
    ]
    weeks = corpus.stream_vocabulary_drift(spark, large_lexicon).collect()
    assert sum(week.tokens for week in weeks) == sum(
        len(review["terms"]) for review in dated_reviews
    )


def test_ingest_quarantines_invalid_lines_unmodified(spark, awkward, tmp_path):
    accepted_ids = {
        row.line_id
        for row in corpus.stream_review_ingest(spark, awkward, str(tmp_path)).collect()
    }
    quarantined = spark.read.parquet(f"{tmp_path}/lines").filter(
        "outcome = 'quarantined'"
    )
    expected = [
        row for row in EDGE_CASE_TABLES["review_lines"] if row[0] not in accepted_ids
    ]
    assert_rows_equal(quarantined.select("line_id", "file_name", "line"), expected)


@pytest.mark.parametrize(
    "cuts", [[], [40, 2990]], ids=["at once", "trickle, backlog, trickle"]
)
def test_online_lda_learns_topics_from_stream(spark, small, data_with, tmp_path, cuts):
    reviews = read_rows(small, "reviews")
    data_dir = data_with(reviews=[])
    for start, end in zip([0, *cuts], [*cuts, len(reviews)]):
        write_rows(data_dir, "reviews", reviews[start:end])
        rows = sorted(
            topics.stream_online_topics(spark, data_dir, str(tmp_path)).collect()
        )

    documents = [by_hand.tokens(review["text"]) for review in reviews]
    counts = by_hand.vocabulary(documents)
    vocabularies = read_rows(small, "vocabularies")
    saved_vocabulary = sorted(
        (row["term_index"], row["term"])
        for row in vocabularies
        if row["corpus"] == "5G"
    )
    assert [row[:3] for row in rows] == [
        (index, term, counts.get(term, 0)) for index, term in saved_vocabulary
    ]
    probabilities = np.array([row.probabilities for row in rows])
    assert (probabilities > 0).all() and probabilities.sum(axis=0) == pytest.approx(
        np.ones(10)
    )
    assert (
        by_hand.gain_over_unigram(documents, [row.term for row in rows], probabilities)
        >= 0.4
    )

    delete_last_commit(tmp_path)
    assert (
        sorted(topics.stream_online_topics(spark, data_dir, str(tmp_path)).collect())
        == rows
    )
    models = [
        TopicModel.load(spark, str(path))
        for path in sorted(tmp_path.glob("models/batch=*"))
    ]
    assert [model.iterations for model in models] == [
        20 * num_batches for num_batches in range(1, len(cuts) + 2)
    ]
