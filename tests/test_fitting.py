"""Tests for the optimizers: topic recovery and invariance to partitioning, restarts and cache loss."""

from dataclasses import replace

import numpy as np
import pytest

from tests import planted
from topicloom import model
from topicloom.fitting import (
    EmFit,
    em,
    fit_model,
    resident,
    slabs,
    start_fit,
    tally,
    training_set,
)
from topicloom.model import TopicModel
from topicloom.settings import EM, ONLINE, OPTIMIZERS, RunSettings


@pytest.fixture(scope="module")
def documents(spark):
    return planted.documents(
        spark, [*planted.generate_reviews(), {"review_id": "empty", "text": None}]
    )


@pytest.fixture(scope="module")
def train(documents):
    with planted.build_training_set(documents) as train_set:
        yield train_set


@pytest.fixture(scope="module", params=OPTIMIZERS)
def settings(request):
    return RunSettings.usual(request.param, k=3, iterations=14)


@pytest.fixture(scope="module")
def fitted(train, settings):
    return fit_model(train, settings)


@pytest.fixture
def shuffled_shares(monkeypatch):
    """Force EM onto its large-corpus code path by disabling the broadcast of topic shares."""
    monkeypatch.setattr(em, "MAX_BROADCAST_SHARE_BYTES", 0)


def assert_same_model(actual: TopicModel, expected: TopicModel) -> None:
    np.testing.assert_allclose(actual.weights, expected.weights, rtol=1e-8)
    np.testing.assert_allclose(actual.alpha, expected.alpha, rtol=1e-8)
    assert (actual.optimizer, actual.beta, actual.iterations) == (
        expected.optimizer,
        expected.beta,
        expected.iterations,
    )


def test_recovers_planted_topics(fitted):
    planted.assert_topics_recovered(
        [topic["term_words"] for topic in fitted.top_terms()]
    )


def test_empty_documents_are_counted_and_excluded(train):
    assert (train.documents, train.empty_documents, train.vectors.count()) == (
        300,
        1,
        300,
    )


@pytest.mark.usefixtures("shuffled_shares")
def test_fit_is_invariant_to_partitioning_sharded_aggregation_and_disk_caching(
    documents, settings, fitted, monkeypatch
):
    monkeypatch.setattr(training_set, "task_count", lambda cells, cores: 5)
    monkeypatch.setattr(tally, "MAX_COLLECTED_BYTES", 1)
    monkeypatch.setattr(slabs, "MAX_HEAP_BYTES", 0)
    with planted.build_training_set(documents.repartition(3, "batch")) as train:
        assert_same_model(fit_model(train, settings), fitted)


@pytest.mark.usefixtures("shuffled_shares")
def test_em_checkpoints_store_terms_once_and_rewrite_only_shares(
    spark, train, tmp_path
):
    with start_fit(train, RunSettings.usual(EM, k=3), str(tmp_path)) as fit:
        for iterations in (1, 2):
            fit.run_to(iterations)
            fit.checkpoint()
        original_shuffle = resident._deal
        shuffled_rdds = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                resident,
                "_deal",
                lambda rdd, count: shuffled_rdds.append(rdd)
                or original_shuffle(rdd, count),
            )
            fit.run_to(3)
            record_kinds = [
                {kind for _, (kind, *_) in rdd.collect()} for rdd in shuffled_rdds
            ]
            fit.checkpoint()
            record_kinds += [
                {kind for _, (kind, *_) in rdd.collect()}
                for rdd in shuffled_rdds[len(record_kinds) :]
            ]
    # An iteration shuffles weights and counts. Shares are only written to checkpoints, and documents are never shuffled.
    assert record_kinds == [{resident._WEIGHTS}, {resident._COUNTS}]
    [mixes_path], [_] = tmp_path.glob("*/iteration-*/mixes"), tmp_path.glob("*/slabs-*")
    assert spark.read.parquet(str(mixes_path)).columns == ["task", "slab", "mixes"]


@pytest.mark.usefixtures("shuffled_shares")
def test_interrupted_fit_resumes_from_checkpoint(
    train, settings, fitted, tmp_path, monkeypatch
):
    with start_fit(train, settings, str(tmp_path)) as interrupted_fit:
        interrupted_fit.run_to(12)
    # Simulate a checkpoint interrupted mid-write, which has no model file.
    next(tmp_path.iterdir()).joinpath("iteration-000013-unfinished").mkdir()
    original_step = type(interrupted_fit)._step
    start_iterations = []
    monkeypatch.setattr(
        type(interrupted_fit),
        "_step",
        lambda fit: start_iterations.append(fit.model.iterations) or original_step(fit),
    )
    assert_same_model(fit_model(train, settings, str(tmp_path)), fitted)
    assert start_iterations == [10, 11, 12, 13]


def test_checkpoints_are_isolated_by_settings_and_data(
    spark, train, settings, tmp_path
):
    renamed_reviews = [
        review | {"review_id": f"other-{review['review_id']}"}
        for review in planted.generate_reviews()
    ]
    with planted.build_training_set(
        planted.documents(spark, renamed_reviews)
    ) as other_train:
        fits = [
            start_fit(train, settings, str(tmp_path)),
            start_fit(train, replace(settings, beta=1.7), str(tmp_path)),
            start_fit(train, replace(settings, seed=1), str(tmp_path)),
            start_fit(other_train, settings, str(tmp_path)),
        ]
    assert len({fit.folder for fit in fits}) == len(fits)


@pytest.mark.usefixtures("shuffled_shares")
def test_em_recovers_from_cache_loss(spark, train):
    settings = RunSettings.usual(EM, k=3, iterations=14)
    with start_fit(train, settings) as fit:
        for iterations in (4, 12):
            fit.run_to(iterations)
            spark.catalog.clearCache()
        assert_same_model(fit.run_to(14), fit_model(train, settings))


@pytest.mark.usefixtures("shuffled_shares")
def test_fit_retains_only_latest_checkpoint_and_unpersists_rdds(
    spark, train, settings, tmp_path
):
    train.lay_out([settings.optimizer])[0].count()
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with start_fit(train, settings, str(tmp_path)) as fit:
        fit.run_to(21)
    assert [path.parent.name[:16] for path in tmp_path.rglob("model.npz")] == [
        "iteration-000020"
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_duplicate_reviews_do_not_skew_partitions(spark):
    reviews = planted.generate_reviews()
    with planted.build_training_set(
        planted.documents(spark, reviews + reviews[:1] * 900).repartition("batch")
    ) as train:
        sizes_df = (
            train.slabs.selectExpr("spark_partition_id() AS task", "documents")
            .groupBy("task")
            .sum("documents")
        )
        assert [size for _, size in sizes_df.collect()] == pytest.approx(
            [1200 / train.tasks] * train.tasks, rel=0.05
        )


@pytest.mark.parametrize(
    ("cells", "cores", "tasks"),
    [(0, 8, 2), (500_000, 8, 4), (10**8, 8, 8), (10**12, 4000, 32_000)],
)
def test_task_count_scales_with_corpus_size(cells, cores, tasks):
    assert training_set.task_count(cells, cores) == tasks


def test_em_rejects_online_model_priors(train):
    with pytest.raises(ValueError, match="above 1"):
        EmFit(train, TopicModel.random(train.vocabulary, RunSettings.usual(ONLINE)))


def test_model_save_load_round_trip(spark, fitted, tmp_path):
    with pytest.raises(FileNotFoundError):
        TopicModel.load(spark, str(tmp_path))
    fitted.save(spark, str(tmp_path))
    loaded = TopicModel.load(spark, str(tmp_path))
    assert_same_model(loaded, fitted)
    assert loaded.vocabulary.to_pylist() == fitted.vocabulary.to_pylist()


@pytest.mark.parametrize(
    "change",
    [
        {"optimizer": "Gibbs"},
        {"alpha": 1.0},
        {"beta": 0.5},
        {"k": 1},
        {"iterations": 0},
        {"alpha": np.nan},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(RunSettings.usual(EM), **change)
