"""Tests that executor-resident fits produce the same models with minimal driver traffic."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD, SparkContext, cloudpickle

from tests import planted
from tests.tables import assert_rows_equal
from tests.test_fitting import assert_same_model
from topicloom import cluster, fitting
from topicloom.fitting import (
    TrainingSet,
    em,
    fit_model,
    resident,
    start_fit,
    tally,
    training_set,
)
from topicloom.fitting.sharded import ShardedFit
from topicloom.fitting.slabs import SLAB_WRITE_OPTIONS, decode_slab
from topicloom.model import TopicModel
from topicloom.operators import inference
from topicloom.settings import EM, ONLINE, OPTIMIZERS, RunSettings
from topicloom.sharded_model import ShardedModel


@pytest.fixture(scope="module")
def documents(spark):
    """A corpus small enough to leave some mini-batches empty. Each document has a unique term seen by only one task."""
    rows = [
        review | {"text": f"{review['text']} only{i}"}
        for i, review in enumerate(planted.generate_reviews(24))
    ]
    return planted.documents(spark, rows)


@pytest.fixture(scope="module")
def train(documents):
    with planted.build_training_set(documents) as train_set:
        yield train_set


@pytest.fixture(scope="module")
def broad(spark):
    """A training set of 3,000 synthetic documents with disjoint terms from a 60,000-term vocabulary."""
    terms = np.arange(60_000, dtype=np.int32)
    vocabulary = pa.table(
        {
            "term_index": terms,
            "term": terms.astype(str),
            "term_count": np.ones(len(terms), int),
        }
    )
    vectors_df = spark.range(0, 3000, 1, 2).selectExpr(
        "CAST(id % 20 AS INT) AS batch",
        "CAST(sequence(20 * id, 20 * id + 19) AS ARRAY<INT>) AS term_indices",
        "array_repeat(1, 20) AS term_counts",
    )
    with TrainingSet(vectors_df, vocabulary) as train_set:
        train_set.lay_out(OPTIMIZERS)
        yield train_set


@pytest.fixture
def traffic(spark, broad, monkeypatch) -> list[int]:
    """Record the pickled size in bytes of every value the driver collects or broadcasts."""
    sizes, df_class = [], type(spark.range(0))
    collect = RDD.collect
    to_arrow = df_class.toArrow
    broadcast = SparkContext.broadcast

    def record_size(value):
        sizes.append(len(pickle.dumps(value)))
        return value

    monkeypatch.setattr(RDD, "collect", lambda rdd: record_size(collect(rdd)))
    monkeypatch.setattr(df_class, "toArrow", lambda df: record_size(to_arrow(df)))
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda sc, value: broadcast(sc, record_size(value))
    )
    return sizes


def assert_bytes_transferred(
    traffic: list[int], model: TopicModel, times: int = 1
) -> None:
    assert sum(traffic) == pytest.approx(times * model.weights.nbytes, rel=0.01)


def test_large_model_is_sharded_instead_of_held_on_driver(spark):
    terms = np.arange(30_000, dtype=np.int32)
    vocabulary = pa.table(
        {
            "term_index": terms,
            "term": terms.astype(str),
            "term_count": np.ones(len(terms), int),
        }
    )
    schema = "batch int, term_indices array<int>, term_counts array<int>"
    vectors_df = spark.createDataFrame(
        [(0, [0, 7], [1, 2]), (1, [7, 29_999], [3, 1])], schema
    )
    with TrainingSet(vectors_df, vocabulary) as train_set:
        model = fit_model(
            train_set, RunSettings(EM, alpha=1.05, beta=1.01, k=300, iterations=2)
        )
        assert isinstance(model, ShardedModel)
        token_counts = {
            row.key: sum(row["values"]) - 3
            for row in model.rows.filter("key IN (0, 1, 7, 29999)").collect()
        }
    assert token_counts == pytest.approx({0: 1, 1: 0, 7: 5, 29_999: 1}, abs=1e-9)


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_sharded_model_resumes_with_different_task_count(
    spark, documents, train, optimizer, tmp_path, monkeypatch
):
    settings = RunSettings.usual(optimizer, k=14, iterations=7)
    checkpoint_dir = str(tmp_path / "checkpoints")
    expected = fit_model(train, settings)
    monkeypatch.setattr(cluster, "MAX_HELD_MODEL_BYTES", 0)
    monkeypatch.setattr(resident, "MAX_SHARD_BYTES", expected.weights.nbytes // 3)
    monkeypatch.setattr(resident, "MAX_PENDING_BYTES", 0)
    for num_tasks, iterations in [(3, 2), (2, 4), (5, 7)]:
        monkeypatch.setattr(training_set, "task_count", lambda cells, cores: num_tasks)
        with planted.build_training_set(documents) as train_set, start_fit(
            train_set, settings, checkpoint_dir
        ) as fit:
            assert isinstance(fit, resident.ResidentFit)
            fit.run_to(iterations).save(spark, str(tmp_path / "model"))
            fit.checkpoint()
    assert len(list((tmp_path / "checkpoints").iterdir())) == 1
    assert_same_model(TopicModel.load(spark, str(tmp_path / "model")), expected)


def test_all_em_implementations_report_same_metrics(train, monkeypatch):
    def fit_and_measure(expected_class: type) -> tuple[float, float]:
        with start_fit(train, RunSettings.usual(EM, k=3)) as fit:
            assert type(fit) is expected_class
            fit.run_to(2)
            return fit.measure()

    expected = fit_and_measure(fitting.EmFit)
    monkeypatch.setattr(tally, "MAX_COLLECTED_BYTES", 0)
    assert fit_and_measure(resident.ResidentEmFit) == pytest.approx(expected, rel=1e-10)
    monkeypatch.setattr(fitting, "fits_task", lambda weights: False)
    assert fit_and_measure(ShardedFit) == pytest.approx(expected, rel=1e-10)


def test_row_groups_stay_small_when_large_rows_follow_small_ones(spark, tmp_path):
    df = spark.range(0, 60, 1, 1).selectExpr(
        "CAST(repeat('x', IF(id < 5, 10, 1000000)) AS BINARY) AS mixes"
    )
    df.write.options(**SLAB_WRITE_OPTIONS, compression="none").parquet(
        str(tmp_path / "mixes")
    )
    [metadata] = map(pq.read_metadata, tmp_path.glob("mixes/*.parquet"))
    sizes = [
        metadata.row_group(group).total_byte_size
        for group in range(metadata.num_row_groups)
    ]
    assert max(sizes) < 1.2 * SLAB_WRITE_OPTIONS["parquet.block.size"]


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_iterations_between_checkpoints_run_as_single_job(spark, broad, optimizer):
    sc = spark.sparkContext
    job_group = f"one-job-{optimizer}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fit_model(broad, RunSettings.usual(optimizer, iterations=5))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


@pytest.mark.parametrize("k", [5, 20])
def test_em_model_is_collected_once(broad, traffic, k):
    assert_bytes_transferred(
        traffic, fit_model(broad, RunSettings.usual(EM, k, iterations=3))
    )


def test_durable_checkpoint_adds_no_driver_traffic(broad, traffic, tmp_path):
    assert_bytes_transferred(
        traffic, fit_model(broad, RunSettings.usual(EM, iterations=11), str(tmp_path))
    )


def test_executors_write_checkpoint_weights(spark, broad, tmp_path):
    with start_fit(broad, RunSettings.usual(EM), str(tmp_path)) as fit:
        model = fit.run_to(1)
        fit.checkpoint()
    [marker_path] = tmp_path.rglob("model.npz")
    assert marker_path.stat().st_size < 1000
    weights_df = spark.read.parquet(str(marker_path.with_name("weights")))
    assert (
        weights_df.selectExpr("sum(length(weights))").first()[0] == model.weights.nbytes
    )


def test_topic_shares_of_large_corpus_are_never_collected(spark, broad, traffic):
    vectors_df = spark.range(30_000).selectExpr(
        "0 AS batch", "array(0, 1) AS term_indices", "array(2, 1) AS term_counts"
    )
    with TrainingSet(vectors_df, broad.vocabulary.slice(0, 2)) as train_set:
        fit_model(train_set, RunSettings.usual(EM, k=5, iterations=2))
    assert sum(traffic) < 2000


@pytest.fixture
def shuffles(monkeypatch) -> list[RDD]:
    """Force EM onto its large-corpus code path and record the shuffled RDDs."""
    original_shuffle = resident._deal
    shuffled_rdds = []
    monkeypatch.setattr(em, "MAX_BROADCAST_SHARE_BYTES", 0)
    monkeypatch.setattr(
        resident,
        "_deal",
        lambda rdd, count: shuffled_rdds.append(rdd) or original_shuffle(rdd, count),
    )
    return shuffled_rdds


def test_online_model_is_collected_once(broad, traffic):
    assert_bytes_transferred(
        traffic, fit_model(broad, RunSettings.usual(ONLINE, k=5, iterations=3))
    )


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_run_to_collects_model_once_per_distinct_target_iteration(
    broad, traffic, optimizer
):
    with start_fit(broad, RunSettings.usual(optimizer)) as fit:
        models = [fit.run_to(iterations) for iterations in (1, 4, 4)]
    assert_bytes_transferred(traffic, models[-1], times=2)


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_executor_resident_fit_matches_driver_fit(train, optimizer, monkeypatch):
    settings = RunSettings.usual(optimizer, k=3, iterations=22)
    expected = fit_model(train, settings)
    monkeypatch.setattr(tally, "MAX_COLLECTED_BYTES", 0)
    with start_fit(train, settings) as fit:
        assert isinstance(fit, resident.ResidentFit)
        assert_same_model(fit.run_to(settings.iterations), expected)


def test_resumed_fit_collects_only_final_model(broad, traffic, tmp_path):
    settings = RunSettings.usual(EM, k=5)
    with start_fit(broad, settings, str(tmp_path)) as interrupted_fit:
        interrupted_fit.run_to(1)
        interrupted_fit.checkpoint()
    traffic.clear()
    assert_bytes_transferred(
        traffic, fit_model(broad, replace(settings, iterations=3), str(tmp_path))
    )


def test_iteration_shuffle_size_is_independent_of_document_count(
    spark, broad, shuffles
):
    def measure_iteration_bytes(num_documents: int) -> int:
        vectors_df = spark.range(num_documents).selectExpr(
            "0 AS batch", "array(0) AS term_indices", "array(2) AS term_counts"
        )
        with TrainingSet(
            vectors_df, broad.vocabulary.slice(0, 2)
        ) as train_set, start_fit(train_set, RunSettings.usual(EM)) as fit:
            fit.run_to(2)
            return sum(len(pickle.dumps(rdd.collect())) for rdd in shuffles[-2:])

    assert measure_iteration_bytes(20_000) == measure_iteration_bytes(200) > 0


def measure_shuffle_bytes(shuffled_rdds: list[RDD]) -> int:
    return sum(
        rdd.map(lambda record: len(pickle.dumps(record))).sum() for rdd in shuffled_rdds
    )


def test_task_local_terms_are_not_shuffled_between_iterations(broad, shuffles):
    with start_fit(broad, RunSettings.usual(EM, k=20)) as fit:
        model = fit.run_to(2)
        *_, counts_rdd, weights_rdd, final_counts_rdd = shuffles
        assert (
            measure_shuffle_bytes([counts_rdd, weights_rdd])
            < 0.05 * model.weights.nbytes
        )
        assert measure_shuffle_bytes([final_counts_rdd]) > model.weights.nbytes
    np.testing.assert_allclose(model.weights.sum(axis=1), 1 + 20 * 0.1)


@pytest.mark.parametrize(("read_ahead", "shared"), [(16, 1), (15, 2)])
def test_task_keeps_terms_local_only_if_shares_fit_read_ahead_buffer(
    read_ahead, shared, monkeypatch
):
    monkeypatch.setattr(resident, "READ_AHEAD_BYTES", read_ahead)
    terms, ones = np.arange(2), np.ones((2, 2))
    weights = (terms, 1, ones, ones[0], ones[0])
    slab = (0, terms[None], ones[:1])
    task = resident._TaskInputs(
        [(0, (resident._WEIGHTS, 0, weights)), (0, (resident._DOCUMENTS, 0, slab))], 2
    )
    [(_, (_, _, payload))] = task.counts(0, ones, task.factors(), np.zeros(3))
    assert payload[1] == shared


def test_documents_sharing_rare_term_are_colocated(spark, broad):
    """All 3,000 synthetic documents contain term 0, every third contains term 1, and the rest share a rare term in pairs."""
    vectors_df = spark.range(0, 3000, 1, 2).selectExpr(
        "0 AS batch",
        "array(0, CAST(IF(id % 3 = 0, 1, 2 + id DIV 3) AS INT)) AS term_indices",
        "array(1, 1) AS term_counts",
    )
    with TrainingSet(vectors_df, broad.vocabulary.slice(0, 1002)) as train_set:
        token_counts = np.zeros((train_set.tasks, 1002), int)
        for row in train_set.slabs.collect():
            np.add.at(
                token_counts[row.task],
                *decode_slab(row.documents, row.terms, row.counts),
            )
    assert token_counts.sum(axis=0).tolist() == [3000, 1000] + [2] * 1000
    assert token_counts[:, 2:].max(axis=0).tolist() == [2] * 1000
    np.testing.assert_allclose(token_counts[:, :2], [[1500, 500]] * 2, rtol=0.01)


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
@pytest.mark.parametrize("is_mounted", [True, False])
def test_checkpoint_shuffles_only_if_directory_is_not_mounted(
    train, optimizer, is_mounted, request, monkeypatch
):
    settings = RunSettings.usual(optimizer, k=3, iterations=4)
    expected = fit_model(train, settings)
    shuffles = request.getfixturevalue("shuffles")
    monkeypatch.setattr(tally, "MAX_COLLECTED_BYTES", 0)
    if not is_mounted:
        monkeypatch.setattr(resident, "mounted", lambda spark, path: None)
    with start_fit(train, settings) as fit:
        fit.run_to(2)
        shuffles.clear()
        fit.checkpoint()
        assert bool(shuffles) != is_mounted
        assert_same_model(fit.run_to(4), expected)


def test_missing_checkpoint_file_raises(tmp_path):
    with pytest.raises(FileNotFoundError, match="partition 3"):
        list(resident._read_partition_rows(str(tmp_path), 3))


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_documents_are_shuffled_only_on_first_fit(
    documents, optimizer, shuffles, monkeypatch
):
    monkeypatch.setattr(tally, "MAX_COLLECTED_BYTES", 0)
    settings = RunSettings.usual(optimizer, k=3, iterations=2)
    with planted.build_training_set(documents) as train_set:
        first_model = fit_model(train_set, settings)
        first_shuffle_count = len(shuffles)
        shuffles.clear()
        assert_same_model(fit_model(train_set, settings), first_model)
    assert len(shuffles) == first_shuffle_count - 1


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_task_code_is_pickled_once_for_all_iterations(broad, optimizer, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    task_inputs_matches = []

    def spy_reducer(pickler, value):
        task_inputs_matches.append(value is resident._TaskInputs)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    fit_model(broad, RunSettings.usual(optimizer, k=5, iterations=3))
    assert sum(task_inputs_matches) == 1


def test_gc_freeze_covers_late_worker_imports():
    try:
        cluster._freeze_gc_if_needed()
        library_objects = [[] for _ in range(50_000)]
        cluster._freeze_gc_if_needed()
        assert len(gc.get_objects()) < len(library_objects)
    finally:
        gc.unfreeze()


@pytest.mark.parametrize("fits_task", [True, False])
def test_resident_model_document_completion_matches_collected_model_on_edge_cases(
    spark, broad, fits_task, monkeypatch
):
    rows = [
        (1, None),
        (2, []),
        (3, ["unknown"]),
        (None, ["7"]),
        (5, ["7", "59999", "7", "8"]),
        (5, ["1", "1"]),
    ]
    documents = spark.createDataFrame(rows, "id int, terms array<string>")
    monkeypatch.setattr(resident, "fits_task", lambda weights: fits_task)
    with start_fit(broad, RunSettings.usual(EM)) as fit:
        resident_model = fit.look_at(1)
        collected_model = fit.run_to(1)
        assert isinstance(resident_model, resident.ResidentModel)
        for subset_df in (documents, documents.filter("id < 4"), documents.limit(0)):
            expected = inference.score_document_completion(
                subset_df, [collected_model]
            ).collect()
            assert_rows_equal(
                inference.score_document_completion_sharded(subset_df, resident_model),
                map(tuple, expected),
            )
