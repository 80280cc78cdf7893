"""EM and online optimizers with all state on the executors. The math and results match the driver-based versions.

Documents and their topic mixtures are partitioned across tasks once and never move. The weights are sharded by term.
In each iteration, one shuffle sends every task the weights for only its own terms, and another returns the token
counts. EM keeps terms that occur in a single task local to it, since such rare terms make up most of a vocabulary.
Weights reach the driver only when a caller fetches the model; scoring and saving do not require that.

Pair RDDs are used because they preserve partitioning through Python code, where DataFrames would be reshuffled.
"""

import math
import pickle
from abc import abstractmethod
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import PrePickledFunction, fits_task, map_batches, map_partitions
from topicloom.fitting.em import SlabStore, check_em_priors
from topicloom.fitting.online import Schedule, infer_bags, update_alpha
from topicloom.fitting.resumable import ResumableFit
from topicloom.fitting.slabs import (
    MIX_SCHEMA,
    SLAB_WRITE_OPTIONS,
    decode_slab,
    choose_storage_level,
)
from topicloom.fitting.training_set import TrainingSet
from topicloom.functions.bags import Bags, matrix_to_arrow
from topicloom.functions.mixtures import TermFactorAccumulator, run_em_step, log_scores
from topicloom.model import Model, TopicModel, expected_scores, terms_per_init_block
from topicloom.operators.vectors import CONTENT_COLUMNS
from topicloom.settings import EM, MINI_BATCHES, ONLINE
from topicloom.sharded_model import (
    WEIGHTS_SCHEMA,
    EncodeFunction,
    ScoreFunction,
    ShardedModel,
)
from topicloom.sources.files import UniqueDirectory, mounted
from topicloom.sources.tables import write_table

# MAX_SHARD_BYTES caps the weights per shard. More shards are used if each would shuffle over SHARD_TRAFFIC_BYTES.
MAX_SHARD_BYTES = 24 << 20
SHARD_TRAFFIC_BYTES = 4 << 20
MAX_BUSY_SHARDS = 1024
# Iterations are chained into a single job until their cached data exceeds this size per task.
MAX_PENDING_BYTES = 128 << 20
# A Python worker's socket can stall when its buffers are full in both directions. To avoid this, a task reads a whole
# file split, or up to this many bytes of topic mixtures, before producing any output.
READ_AHEAD_BYTES = 256 << 20

_PACKED_SCHEMA = "terms binary, weights binary"
# A task's records have the form (task, (kind, key, payload)) and arrive ordered by kind, as listed here.
_WEIGHTS, _DOCUMENTS, _MIXES, _COUNTS = range(4)


@dataclass(frozen=True, eq=False, kw_only=True)
class ResidentModel(ShardedModel):
    """A view of a fit's current model, backed by the ``shards`` of ``state``. Valid until the fit advances or ends."""

    train: TrainingSet
    state: RDD
    shards: int

    def score_often(
        self,
        documents: DataFrame,
        encode: EncodeFunction,
        fields: str,
        score_fn: ScoreFunction,
    ) -> DataFrame:
        """Score documents, encoding and partitioning them once per training set. Later calls shuffle only weights."""
        train = self.train
        n_terms = len(self.vocabulary)
        shards = self.shards
        if not fits_task(n_terms * self.k):
            return super().score_often(documents, encode, fields, score_fn)
        schema = StructType(
            documents.drop(*CONTENT_COLUMNS).schema.fields
            + StructType.fromDDL(fields).fields
        )
        cache_key = (documents, fields, self.pattern)
        arrow_schema = to_arrow_schema(schema)

        def build_term_requests() -> RDD:
            return _deal(
                map_partitions(
                    partitioned_docs, _make_term_request_fn(n_terms, shards)
                ),
                shards,
            )

        def send_weights(shard: int, records: Iterable[tuple]) -> Iterator[tuple]:
            (weights, totals, alpha, _), *requests = records
            for _, (_, (_, task), terms) in requests:
                yield task, (
                    _WEIGHTS,
                    shard,
                    (
                        terms,
                        len(terms),
                        weights.take(terms // shards, axis=0),
                        totals,
                        alpha,
                    ),
                )

        def score_partition(_: int, records: Iterable[tuple]) -> Iterator[tuple[bytes]]:
            inputs = _TaskInputs(records, n_terms)
            for bags, passthrough in inputs.batches():
                yield (
                    pickle.dumps(
                        pa.record_batch(
                            [*passthrough, *score_fn(bags, inputs.weights)],
                            schema=arrow_schema,
                        )
                    ),
                )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(rows.as_buffer())
                for batch in list(batches)
                for rows in batch["rows"]
            )

        partitioned_docs = train.dealt_once(
            cache_key, lambda: _distribute_batches(encode(documents), train.tasks)
        )
        shard_inputs = self.state.union(
            train.dealt_once((*cache_key, shards), build_term_requests)
        )
        scored = map_partitions(
            _deal(map_partitions(shard_inputs, send_weights), train.tasks).union(
                partitioned_docs
            ),
            score_partition,
        )
        packed_df = train.spark.createDataFrame(
            scored, StructType.fromDDL("rows binary"), verifySchema=False
        )
        return map_batches(packed_df, deserialize, schema)


class ResidentFit(ResumableFit):
    """Base class for sharded fits. Shard ``s`` holds terms ``s``, ``s + shards``, ... in a single record.

    The record is (weights, totals, alpha, requests). ``requests`` maps each mini-batch and task to (terms, n_shared,
    n_current): the terms in its documents, of which the first ``n_shared`` also occur elsewhere and the first
    ``n_current`` have up-to-date weights in the shard. A lost partition is recomputed from the last checkpoint. The
    weights of ``model`` are up to date whenever ``run_to`` returns.
    """

    def __init__(
        self,
        train: TrainingSet,
        start: Model,
        checkpoint_dir: str | None,
        n_tasks: int,
        *settings: object,
    ) -> None:
        super().__init__(train, start, checkpoint_dir, "resident", *settings)
        self._tasks = n_tasks
        self._model_bytes = 8 * len(start.vocabulary) * start.k
        shards_for_traffic = min(
            math.ceil(n_tasks * self._model_bytes / SHARD_TRAFFIC_BYTES),
            n_tasks,
            MAX_BUSY_SHARDS,
        )
        self._shards = max(
            1, shards_for_traffic, math.ceil(self._model_bytes / MAX_SHARD_BYTES)
        )
        self._documents: RDD | None = None
        self._askers: RDD | None = None
        self._state: RDD | None = None
        self._layout: list[RDD] = []
        self._iterations: list[list[RDD]] = []
        self._gathered_iterations = 0
        self._gathered: UniqueDirectory | None = None

    def run_to(self, iterations: int) -> Model:
        super().run_to(iterations)
        if self.model.iterations != self._gathered_iterations:
            self.model, self._gathered_iterations = (
                self._gather(),
                self.model.iterations,
            )
            self._forget(keep=1)
        return self.model

    def look_at(self, iterations: int) -> Model:
        super().run_to(iterations)
        if self.model.iterations == self._gathered_iterations:
            return self.model
        rows = _unpack_weights(self._packed_weights(), self.model.k)
        arrays = self._arrays()
        self._forget(keep=1)
        storage_args = {
            "folder": self.train.folder,
            "train": self.train,
            "state": self._settle(),
            "shards": self._shards,
        }
        return ResidentModel(
            rows=rows, **arrays, **storage_args, **_get_model_metadata(self.model)
        )

    @abstractmethod
    def _deal_documents(self) -> RDD:
        """Return document records partitioned by task. Each payload starts with its mini-batch ID and terms."""

    def _begin(self) -> None:
        """Shard the initial weights, unless the state is already initialized or restored from a checkpoint."""
        if self._iterations:
            return
        model, shards = self.model, self._shards
        if isinstance(model, TopicModel):
            terms = np.arange(len(model.weights), dtype=np.int32)
            parts = [
                (terms[shard::shards].tobytes(), model.weights[shard::shards].tobytes())
                for shard in range(shards)
            ]
            self._deal_weights(
                self.train.spark.sparkContext.parallelize(parts, shards),
                model.weights.sum(axis=0),
            )
        else:
            self._deal_weights(_pack_weights(model.rows, model.k).rdd, model.totals)

    def _deal_weights(self, packed_weights: RDD, totals: np.ndarray) -> None:
        n_terms = len(self.model.vocabulary)
        alpha = self.model.alpha
        shards = self._shards
        if self._documents is None:
            # Fits share the shuffle output, but each caches its own RDD so it can unpersist independently.
            documents = map_partitions(
                self._deal_documents(), lambda _, records: list(records), in_place=True
            )
            self._documents = self._keep(documents, 5 * self.train.cells / self._tasks)
            requests = _deal(
                map_partitions(self._documents, _make_term_request_fn(n_terms, shards)),
                shards,
            )
            requests = map_partitions(
                requests, _make_term_order_fn(shards), in_place=True
            )
            self._askers = self._keep(requests, 4 * self.train.cells / shards)
        sharded_weights = _deal(
            map_partitions(packed_weights, _make_weight_split_fn(len(alpha), shards)),
            shards,
        )
        self._start_from(
            self._askers.union(sharded_weights),
            _make_shard_build_fn(n_terms, shards, totals, alpha),
        )

    def _start_from(self, records: RDD, build_shard: Callable) -> None:
        state = map_partitions(records, build_shard, in_place=True)
        self._forget(keep=0)
        self._state = _persist_by_size(state, self._model_bytes / self._shards)
        self._iterations.append([self._state])

    def _with_weights(self, documents: RDD, batch: int = 0) -> RDD:
        """Prepend to each partition of ``documents`` the current weights of the terms it uses in ``batch``."""
        shards = self._shards

        def send_weights(shard: int, records: Iterable[tuple]) -> Iterator[tuple]:
            for weights, totals, alpha, requests in records:
                for task, (terms, n_shared, n_current) in requests.get(
                    batch, {}
                ).items():
                    task_weights = weights.take(terms[:n_current] // shards, axis=0)
                    yield task, (
                        _WEIGHTS,
                        shard,
                        (terms, n_shared, task_weights, totals, alpha),
                    )

        return _deal(
            map_partitions(self._current(whole=False), send_weights), self._tasks
        ).union(documents)

    def _current(self, whole: bool) -> RDD:
        """Return the latest shards. Unless ``whole`` is set, they may hold only what the next iteration needs."""
        return self._state

    def _advance(self, state: RDD | None, cached_rdd: RDD, cached_bytes: int) -> None:
        """Record an iteration and its cached RDD. A job runs only once the pending data exceeds the size limit."""
        self._state = state
        self._iterations.append([cached_rdd])
        if len(self._iterations) * cached_bytes > MAX_PENDING_BYTES * self._tasks:
            self._settle(whole=False).count()
            self._forget(keep=1)

    def _settle(self, whole: bool = True) -> RDD:
        """Return the current shards, persisted for reuse."""
        state = self._current(whole)
        if not state.is_cached:
            self._iterations[-1].append(
                _persist_by_size(state, self._model_bytes / self._shards)
            )
        return state

    def _gather(self) -> Model:
        model = self.model
        if isinstance(model, TopicModel):
            weights = np.empty(model.weights.shape)
            parts = self._settle().map(lambda shard: shard[:3]).collect()
            for shard, (shard_weights, _, _) in enumerate(parts[: self._shards]):
                weights[shard :: self._shards] = shard_weights
            return replace(model, weights=weights, alpha=parts[0][2])
        folder = UniqueDirectory(self.train.spark, self.train.folder, "iteration")
        rows = write_table(
            _unpack_weights(self._packed_weights(), model.k), folder.path, "model"
        )
        if self._gathered is not None:
            self._gathered.remove()
        self._gathered = folder
        return replace(model, rows=rows, folder=folder.path, **self._arrays())

    def _packed_weights(self) -> DataFrame:
        shards = self._shards
        block_size = terms_per_init_block(self.model.k)

        def serialize(
            shard: int, records: Iterable[tuple]
        ) -> Iterator[tuple[bytes, bytes]]:
            for weights, *_ in records:
                terms = shard + shards * np.arange(len(weights), dtype=np.int32)
                for offset in range(0, len(terms), block_size):
                    yield terms[offset : offset + block_size].tobytes(), weights[
                        offset : offset + block_size
                    ].tobytes()

        schema = StructType.fromDDL(_PACKED_SCHEMA)
        return self.train.spark.createDataFrame(
            map_partitions(self._settle(), serialize), schema, verifySchema=False
        )

    def _arrays(self) -> dict[str, np.ndarray]:
        totals, alpha = self._settle().map(lambda shard: shard[1:3]).collect()[0]
        return {"totals": totals, "alpha": alpha}

    def _save(self, path: str) -> dict[str, np.ndarray]:
        """Write and reload a checkpoint. On a mounted path, each partition reads its own files without a shuffle."""
        self._packed_weights().write.options(
            **SLAB_WRITE_OPTIONS, compression="none"
        ).parquet(f"{path}/weights")
        arrays = self._arrays()
        self._save_documents(path)
        if folder := mounted(self.train.spark, f"{path}/weights"):
            n_terms = len(self.model.vocabulary)
            shards = self._shards
            split_weights = _make_weight_split_fn(self.model.k, shards)
            build_shard = _make_shard_build_fn(n_terms, shards, **arrays)

            def reload_shard(shard: int, requests: Iterable[tuple]) -> Iterator[tuple]:
                saved_rows = (
                    _read_partition_rows(folder, shard)
                    if _count_shard_terms(shard, n_terms, shards)
                    else ()
                )
                return build_shard(
                    shard, chain(requests, split_weights(shard, saved_rows))
                )

            self._start_from(self._askers, reload_shard)
        else:
            self._load_weights(path, arrays)
        return arrays

    def _load(self, path: str, arrays: dict[str, np.ndarray]) -> None:
        self._release()
        self._load_documents(path)
        self._load_weights(path, arrays)

    def _load_weights(self, path: str, arrays: dict[str, np.ndarray]) -> None:
        self.model = replace(self.model, alpha=arrays["alpha"])
        self._deal_weights(
            self.train.spark.read.schema(_PACKED_SCHEMA).parquet(f"{path}/weights").rdd,
            arrays["totals"],
        )

    def _keep(self, records: RDD, partition_bytes: float) -> RDD:
        self._layout.append(_persist_by_size(records, partition_bytes))
        return records

    def _forget(self, keep: int) -> None:
        """Remove the shuffle files and unpersist the RDDs of all but the last ``keep`` iterations."""
        stale_rdds = [
            rdd
            for _ in range(len(self._iterations) - keep)
            for rdd in self._iterations.pop(0)
        ]
        for rdd in stale_rdds:
            rdd.cleanShuffleDependencies(blocking=keep > 0)
        for rdd in stale_rdds:
            rdd.unpersist()

    def _release(self) -> None:
        self._forget(keep=0)
        while self._layout:
            self._layout.pop().unpersist()
        self._documents = self._askers = self._state = None


class ResidentEmFit(ResidentFit):
    """Sharded EM training. Document topic mixtures leave their task only for checkpointing.

    A term is task-local if no other task uses it. Its new weights are just its counts plus the prior's smoothing, so
    they are sent to the shards only when the full model is needed.
    """

    def __init__(
        self, train: TrainingSet, start: Model, checkpoint_dir: str | None = None
    ) -> None:
        check_em_priors(start)
        super().__init__(train, start, checkpoint_dir, train.tasks)
        self._slabs = SlabStore(train, self.folder)
        self._mixes: RDD | None = None
        self._partial: RDD | None = None
        self._divide = PrePickledFunction(
            _make_e_step_fn(len(start.vocabulary), start.beta)
        )
        self._update = PrePickledFunction(
            _make_em_update_fn(
                len(start.vocabulary), self._shards, start.alpha, start.beta
            )
        )

    def __exit__(self, *exc_info: object) -> None:
        super().__exit__(*exc_info)
        self._slabs.release()

    def measure(self) -> tuple[float, float]:
        """Return the log-likelihood and the unnormalized log posterior. See ``EmFit.measure``."""
        n_terms = len(self.model.vocabulary)
        beta = self.model.beta

        def evaluate_partition(
            _: int, records: Iterable[tuple]
        ) -> Iterator[np.ndarray]:
            inputs = _TaskInputs(records, n_terms, beta - 1)
            for _, term_indices, counts, mixtures in inputs.slabs():
                log_likelihood = log_scores(
                    inputs.weights.take(term_indices, axis=0),
                    counts,
                    mixtures / inputs.totals,
                ).sum()
                yield np.array(
                    [log_likelihood, ((inputs.alpha - 1) * np.log(mixtures)).sum()]
                )

        log_likelihood, mixture_log_prior = (
            map_partitions(self._task_records(), evaluate_partition)
            .fold(np.zeros(2), np.add)
            .tolist()
        )
        log_probabilities = (
            self._settle()
            .map(lambda shard: float(np.log(shard[0] / shard[1]).sum()))
            .sum()
        )
        return (
            log_likelihood,
            log_likelihood + mixture_log_prior + (beta - 1) * log_probabilities,
        )

    def discard_checkpoint(self) -> None:
        super().discard_checkpoint()
        self._slabs.discard()

    def _deal_documents(self) -> RDD:
        def deserialize(_: int, rows: Iterable) -> Iterator[tuple]:
            for row in list(rows):
                yield row.task, (
                    _DOCUMENTS,
                    row.slab,
                    (0, *decode_slab(row.documents, row.terms, row.counts)),
                )

        def partition_slabs() -> RDD:
            return _deal(
                map_partitions(self._slabs.frame.select("*").rdd, deserialize),
                self._tasks,
            )

        return (
            self.train.dealt_once(EM, partition_slabs)
            if self._slabs.frame is self.train.slabs
            else partition_slabs()
        )

    def _task_records(self) -> RDD:
        self._begin()
        records = self._with_weights(self._documents)
        return records if self._mixes is None else records.union(self._mixes)

    def _current(self, whole: bool) -> RDD:
        def send_counts(_: int, records: Iterable[tuple]) -> Iterator[tuple]:
            for shard, (_, task, (token_counts, n_shared, stats)) in [
                record for record in records if record[1][0] == _COUNTS
            ]:
                yield shard, (
                    _COUNTS,
                    task,
                    (
                        token_counts if whole else token_counts[:n_shared],
                        n_shared,
                        stats,
                    ),
                )

        if self._state is None or (whole and self._state is self._partial):
            counts = _deal(map_partitions(self._mixes, send_counts), self._shards)
            self._state = map_partitions(
                self._askers.union(counts), self._update, in_place=True
            )
            self._partial = None if whole else self._state
        return self._state

    def _step(self) -> Model:
        mixture_bytes = 8 * self.model.k * self.train.documents
        e_step_rdd = map_partitions(self._task_records(), self._divide, in_place=True)
        self._mixes = _persist_by_size(
            e_step_rdd, (mixture_bytes + self._model_bytes) / self._tasks
        )
        self._advance(None, e_step_rdd, mixture_bytes + self._model_bytes)
        return self.model

    def _save_documents(self, path: str) -> None:
        def serialize(_: int, records: Iterable[tuple]) -> Iterator[tuple]:
            return (
                (task, slab, mixtures.tobytes())
                for task, (kind, slab, mixtures) in records
                if kind == _MIXES
            )

        def reload_mixtures(task: int, documents: Iterable[tuple]) -> Iterator[tuple]:
            pending_sizes = {
                slab: len(terms) for _, (_, slab, (_, terms, _)) in documents
            }
            for _, slab, mixtures in (
                _read_partition_rows(folder, task) if pending_sizes else ()
            ):
                yield task, (
                    _MIXES,
                    slab,
                    np.frombuffer(mixtures).reshape(pending_sizes.pop(slab), -1),
                )
            if pending_sizes:
                raise FileNotFoundError(f"{folder} lacks some shares of task {task}")

        folder = mounted(self.train.spark, f"{path}/mixes")
        if self._scratch is None:
            self._slabs.save(path)
        rows = map_partitions(self._mixes, serialize)
        schema = from_arrow_schema(MIX_SCHEMA)
        mixtures_df = self.train.spark.createDataFrame(rows, schema, verifySchema=False)
        mixtures_df.write.options(**SLAB_WRITE_OPTIONS, compression="none").parquet(
            f"{path}/mixes"
        )
        if folder:
            self._mixes = map_partitions(
                self._documents, reload_mixtures, in_place=True
            )
        else:
            self._load_mixes(path)

    def _load_documents(self, path: str) -> None:
        self._slabs.load(path)
        self._load_mixes(path)

    def _load_mixes(self, path: str) -> None:
        k = self.model.k

        def deserialize(_: int, rows: Iterable) -> Iterator[tuple]:
            return (
                (task, (_MIXES, slab, np.frombuffer(mixtures).reshape(-1, k)))
                for task, slab, mixtures in list(rows)
            )

        mixtures_df = self.train.spark.read.schema(
            from_arrow_schema(MIX_SCHEMA)
        ).parquet(f"{path}/mixes")
        self._mixes = _deal(map_partitions(mixtures_df.rdd, deserialize), self._tasks)


class ResidentOnlineFit(ResidentFit):
    """Sharded online training. Mini-batches are cached separately on first use, so later updates read only theirs."""

    def __init__(
        self,
        train: TrainingSet,
        start: Model,
        checkpoint_dir: str | None = None,
        schedule: Schedule = Schedule(),
    ) -> None:
        super().__init__(train, start, checkpoint_dir, train.batch_tasks, schedule)
        self._schedule = schedule
        self._batches: dict[int, RDD] = {}
        self._infer = PrePickledFunction(
            _make_online_inference_fn(
                len(start.vocabulary), schedule.document_steps, schedule.tolerance
            )
        )

    def _deal_documents(self) -> RDD:
        return self.train.dealt_once(
            ONLINE, lambda: _deal(self._pack_documents(), self._tasks)
        )

    def _pack_documents(self) -> RDD:
        n_tasks = self._tasks
        schema = (
            "task bigint, batch bigint, terms binary, counts binary, offsets binary"
        )

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_ids = batch["batch"].to_numpy()
                first_task = int(batch["term_indices"].flatten().to_numpy().sum())
                rows = []
                for batch_id in np.unique(batch_ids).tolist():
                    row_indices = np.flatnonzero(batch_ids == batch_id)
                    for task_offset in range(min(n_tasks, len(row_indices))):
                        task_rows = batch.take(row_indices[task_offset::n_tasks])
                        bags = Bags.from_arrow(
                            task_rows["term_indices"], task_rows["term_counts"]
                        )
                        payload = {
                            name: getattr(bags, name).tobytes()
                            for name in ("terms", "counts", "offsets")
                        }
                        rows.append(
                            {
                                "task": (first_task + task_offset) % n_tasks,
                                "batch": batch_id,
                            }
                            | payload
                        )
                yield pa.RecordBatch.from_pylist(rows)

        def deserialize(_: int, rows: Iterable) -> Iterator[tuple]:
            for task, batch, terms, counts, offsets in list(rows):
                terms = np.frombuffer(terms, np.int32)
                counts = np.frombuffer(counts, np.int32)
                downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
                yield task, (
                    _DOCUMENTS,
                    batch,
                    (batch, terms, downcast_counts, np.frombuffer(offsets, np.int64)),
                )

        return map_partitions(
            map_batches(self.train.mini_batches, serialize, schema).rdd, deserialize
        )

    def _step(self) -> Model:
        model = self.model
        schedule = self._schedule
        n_terms = len(self.model.vocabulary)
        batch = model.iterations % MINI_BATCHES
        self._begin()
        if batch not in self._batches:
            batch_docs = self._documents.filter(lambda record: record[1][1] == batch)
            self._batches[batch] = self._keep(
                batch_docs, 5 * self.train.cells / self._tasks
            )
        counts = map_partitions(
            self._with_weights(self._batches[batch], batch), self._infer
        )
        update_shard = _make_online_update_fn(
            n_terms, self._shards, model.beta, schedule, model.iterations
        )
        state = map_partitions(
            self._state.union(_deal(counts, self._shards)), update_shard, in_place=True
        )
        self._advance(
            state,
            _persist_by_size(state, self._model_bytes / self._shards),
            self._model_bytes,
        )
        return model

    def _release(self) -> None:
        super()._release()
        self._batches.clear()


class _TaskInputs:
    """A task's parsed input records: its term ``weights``, its ``documents`` and, for EM, their topic mixtures.

    Each shard lists the task's shared terms first. If it sends no weights for the remaining terms, they are computed
    as the task's own counts from the previous iteration plus ``smoothing``.
    """

    # Approximate number of cells that the online optimizer processes per vectorized inference call.
    BAG_CELLS = 1 << 20

    def __init__(
        self, records: Iterable[tuple], n_terms: int, smoothing: float = 0.0
    ) -> None:
        shard_payloads = {}
        previous_counts = {}
        self.documents = []
        self._rest = iter(records)
        mixture_buffer, buffered_bytes = deque(), 0
        for record in self._rest:
            kind, key, payload = record[1]
            if kind == _WEIGHTS:
                shard_payloads[key] = payload
            elif kind == _DOCUMENTS:
                self.documents.append((key, payload[1:]))
            elif kind == _COUNTS:
                previous_counts[record[0]] = payload[0]
            elif kind == _MIXES:
                mixture_buffer.append(record)
                if (
                    buffered_bytes := buffered_bytes + payload.nbytes
                ) > READ_AHEAD_BYTES:
                    break
        self._rest = chain(
            (mixture_buffer.popleft() for _ in range(len(mixture_buffer))), self._rest
        )
        if shard_payloads:
            self._senders = sorted(shard_payloads)
            terms, shared_lengths, weights, totals, alphas = zip(
                *map(shard_payloads.get, self._senders)
            )
            self.totals = totals[0]
            self.alpha = alphas[0]
            lengths = [len(shard_terms) for shard_terms in terms]
            # The previous counts follow the mixtures, so if they are past the read-ahead limit, treat all terms as shared.
            self._shared = (
                lengths if self._share_bytes() > READ_AHEAD_BYTES else shared_lengths
            )
            self._ends = np.cumsum(lengths)
            self._places = np.zeros(n_terms, np.intp)
            self.weights = np.empty((self._ends[-1], len(self.alpha)))
            self._places[np.concatenate(terms)] = np.arange(len(self.weights))
            for shard, received, shard_weights in zip(
                self._senders, weights, np.split(self.weights, self._ends[:-1])
            ):
                shard_weights[: len(received)] = received
                if len(received) < len(shard_weights):
                    np.add(
                        previous_counts.pop(shard)[len(received) :],
                        smoothing,
                        out=shard_weights[len(received) :],
                    )

    def _share_bytes(self) -> int:
        return (
            8 * len(self.alpha) * sum(len(terms) for _, (terms, *_) in self.documents)
        )

    def factors(self) -> TermFactorAccumulator:
        return TermFactorAccumulator(np.zeros(self.weights.shape))

    def slabs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slab's ID, term indices into ``weights``, counts and topic mixtures (initially uniform)."""
        pending_slabs = dict(self.documents)
        for _, (kind, slab, mixtures) in self._rest:
            if kind == _MIXES:
                terms, counts = pending_slabs.pop(slab)
                yield slab, self._places.take(terms), counts, mixtures
        for slab, (terms, counts) in sorted(pending_slabs.items()):
            yield slab, self._places.take(terms), counts, np.full(
                (len(terms), len(self.alpha)), 1 / len(self.alpha)
            )

    def bags(self) -> Iterator[Bags]:
        """Yield the mini-batch's documents in chunks, with terms remapped to row indices of ``weights``."""
        chunks, n_cells = defaultdict(list), 0
        for _, (terms, counts, offsets) in self.documents:
            chunks[n_cells // self.BAG_CELLS].append((np.diff(offsets), terms, counts))
            n_cells += max(len(terms), len(offsets) * len(self.alpha))
        for chunk in chunks.values():
            lengths, terms, counts = map(np.concatenate, zip(*chunk))
            yield Bags(np.append(0, lengths.cumsum()), self._places.take(terms), counts)

    def batches(self) -> Iterator[tuple[Bags, list[pa.Array]]]:
        """Yield each batch from ``_distribute_batches`` as bags indexed into ``weights``, plus passthrough columns."""
        for _, (terms, counts, offsets, passthrough) in sorted(
            self.documents, key=lambda batch: batch[0]
        ):
            yield Bags(offsets, self._places.take(terms), counts), passthrough

    def counts(
        self,
        task: int,
        scores: np.ndarray,
        factors: TermFactorAccumulator,
        overall: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield, per shard, the token counts in its term order, the number of shared terms and the task's statistics."""
        token_counts = factors.finish()
        token_counts *= scores
        stats = np.append(token_counts.sum(axis=0), overall)
        for shard, n_shared, shard_counts in zip(
            self._senders, self._shared, np.split(token_counts, self._ends[:-1])
        ):
            yield shard, (_COUNTS, task, (shard_counts, n_shared, stats))


def _deal(records: RDD, partitions: int) -> RDD:
    """Partition records using each key as the partition ID. A union of such RDDs merges corresponding partitions."""
    partitioned = records.partitionBy(partitions, int)
    # Shuffled records are pickled lists like any others. Declare that, or a union reserializes them in a second worker.
    partitioned._jrdd_deserializer = records.context.serializer
    return partitioned


def _distribute_batches(vectors_df: DataFrame, n_tasks: int) -> RDD:
    """Distribute Arrow batches of count vectors and their passthrough columns round-robin across tasks."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms, counts = Bags.from_arrow(
                batch["term_indices"], batch["term_counts"]
            )
            downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            passthrough = batch.drop_columns(["term_indices", "term_counts"]).columns
            yield pa.record_batch(
                {
                    "content": [
                        pickle.dumps((0, terms, downcast_counts, offsets, passthrough))
                    ]
                }
            )

    def deserialize(partition_id: int, rows: Iterable) -> Iterator[tuple]:
        for position, row in enumerate(list(rows), partition_id):
            yield position % n_tasks, (
                _DOCUMENTS,
                (partition_id, position),
                pickle.loads(row.content),
            )

    return _deal(
        map_partitions(
            map_batches(vectors_df, serialize, "content binary").rdd, deserialize
        ),
        n_tasks,
    )


def _get_model_metadata(model: Model) -> dict[str, object]:
    return {
        name: getattr(model, name)
        for name in ("vocabulary", "optimizer", "beta", "iterations", "seed", "pattern")
    }


def _persist_by_size(records: RDD, partition_bytes: float) -> RDD:
    in_memory = choose_storage_level(partition_bytes).useMemory
    return records.persist(
        StorageLevel.MEMORY_AND_DISK if in_memory else StorageLevel.DISK_ONLY
    )


def _read_partition_rows(folder: str, partition_id: int) -> Iterator[tuple]:
    """Yield the rows that one partition wrote to a mounted Parquet directory, reading one row group at a time."""
    part_paths = sorted(Path(folder).glob(f"part-{partition_id:05d}-*"))
    if not part_paths:
        raise FileNotFoundError(f"{folder} lacks the files of partition {partition_id}")
    for part_path in part_paths:
        with pq.ParquetFile(part_path) as parquet_file:
            for row_group in range(parquet_file.num_row_groups):
                yield from zip(
                    *parquet_file.read_row_group(row_group, use_threads=False)
                    .to_pydict()
                    .values()
                )


def _count_shard_terms(partition_id: int, n_terms: int, shards: int) -> int:
    return len(range(partition_id, n_terms, shards)) if partition_id < shards else 0


def _make_term_request_fn(n_terms: int, shards: int) -> Callable:
    """Return a function that emits term requests. Non-empty tasks query every shard, so all shards get the same sums."""

    def request_terms(task: int, records: Iterable[tuple]) -> Iterator[tuple]:
        term_masks = defaultdict(lambda: np.zeros(n_terms, bool))
        for _, (_, _, (batch, terms, *_)) in records:
            term_masks[batch][terms] = True
        for batch, term_mask in term_masks.items():
            for shard in range(shards):
                terms = shard + shards * np.flatnonzero(term_mask[shard::shards])
                yield shard, (_DOCUMENTS, (batch, task), terms.astype(np.int32))

    return request_terms


def _make_weight_split_fn(k: int, shards: int) -> Callable:
    def split_weights(
        _: int, packed_rows: Iterable[tuple[bytes, bytes]]
    ) -> Iterator[tuple]:
        for terms, weights in list(packed_rows):
            terms = np.frombuffer(terms, np.int32)
            weights = np.frombuffer(weights).reshape(-1, k)
            for shard in np.unique(terms % shards).tolist():
                shard_mask = terms % shards == shard
                yield shard, (_WEIGHTS, terms[shard_mask], weights[shard_mask])

    return split_weights


def _make_shard_build_fn(
    n_terms: int, shards: int, totals: np.ndarray, alpha: np.ndarray
) -> Callable:
    def build_shard(shard: int, records: Iterable[tuple]) -> Iterator[tuple]:
        weights = np.zeros((_count_shard_terms(shard, n_terms, shards), len(alpha)))
        requests = {}
        for _, (kind, key, payload) in records:
            if kind == _WEIGHTS:
                weights[key // shards] = payload
            else:
                requests.setdefault(key[0], {})[key[1]] = payload
        yield weights, totals, alpha, requests

    return build_shard


def _make_term_order_fn(shards: int) -> Callable:
    def order_shared_first(shard: int, records: Iterable[tuple]) -> Iterator[tuple]:
        requests = {key: terms for _, (_, key, terms) in records}
        request_counts = np.bincount(
            np.concatenate([np.zeros(0, np.int32), *requests.values()]) // shards
        )
        for key, terms in requests.items():
            is_shared = request_counts[terms // shards] > 1
            yield shard, (
                _DOCUMENTS,
                key,
                (
                    np.append(terms[is_shared], terms[~is_shared]),
                    int(is_shared.sum()),
                    len(terms),
                ),
            )

    return order_shared_first


def _make_e_step_fn(n_terms: int, beta: float) -> Callable:
    def run_e_step(task: int, records: Iterable[tuple]) -> Iterator[tuple]:
        inputs = _TaskInputs(records, n_terms, beta - 1)
        if not inputs.documents:
            return
        probabilities = np.divide(inputs.weights, inputs.totals, out=inputs.weights)
        factors = inputs.factors()
        for slab, term_indices, counts, mixtures in inputs.slabs():
            yield task, (
                _MIXES,
                slab,
                run_em_step(
                    probabilities, term_indices, counts, mixtures, inputs.alpha, factors
                ),
            )
        yield from inputs.counts(
            task, probabilities, factors, np.zeros(1 + len(inputs.alpha))
        )

    return run_e_step


def _make_online_inference_fn(n_terms: int, steps: int, tolerance: float) -> Callable:
    def infer_partition(task: int, records: Iterable[tuple]) -> Iterator[tuple]:
        inputs = _TaskInputs(records, n_terms)
        if not inputs.documents:
            return
        scores = expected_scores(inputs.weights, inputs.totals)[0]
        factors = inputs.factors()
        doc_stats = sum(
            infer_bags(bags, scores, inputs.alpha, steps, tolerance, factors)
            for bags in inputs.bags()
        )
        yield from inputs.counts(task, scores, factors, doc_stats)

    return infer_partition


def _make_em_update_fn(
    n_terms: int, shards: int, alpha: np.ndarray, beta: float
) -> Callable:
    """Return the M-step function. It needs only a shard's term requests and their counts, not the previous weights."""

    def update_shard(shard: int, records: Iterable[tuple]) -> Iterator[tuple]:
        weights = np.full(
            (_count_shard_terms(shard, n_terms, shards), len(alpha)), beta - 1.0
        )
        requests = {}
        stats_by_task = {}
        for _, (kind, key, payload) in records:
            if kind == _COUNTS:
                (token_counts, n_shared, stats_by_task[key]), terms = (
                    payload,
                    requests[key][0],
                )
                weights[terms[: len(token_counts)] // shards] += token_counts
                requests[key] = terms, n_shared, len(token_counts)
            else:
                requests[key[1]] = payload
        yield weights, (beta - 1) * n_terms + _sum_task_stats(
            stats_by_task, len(alpha)
        )[0], alpha, {0: requests}

    return update_shard


def _make_online_update_fn(
    n_terms: int, shards: int, beta: float, schedule: Schedule, completed_updates: int
) -> Callable:
    batch = completed_updates % MINI_BATCHES
    learning_rate = schedule.rate(completed_updates)
    scale = MINI_BATCHES / schedule.corpus_share
    learn_alpha = schedule.learn_alpha

    def update_shard(_: int, records: Iterable[tuple]) -> Iterator[tuple]:
        records = iter(records)
        old_weights, totals, alpha, requests = next(records)
        weights = (1 - learning_rate) * old_weights + learning_rate * beta
        stats_by_task = {}
        for _, (_, task, payload) in records:
            token_counts, _, stats_by_task[task] = payload
            weights[requests[batch][task][0] // shards] += (
                learning_rate * scale * token_counts
            )
        topic_counts, n_docs, log_proportions = _sum_task_stats(
            stats_by_task, len(alpha)
        )
        if not n_docs:
            yield old_weights, totals, alpha, requests
            return
        totals = (1 - learning_rate) * totals + learning_rate * (
            beta * n_terms + scale * topic_counts
        )
        yield weights, totals, (
            update_alpha(alpha, log_proportions / n_docs, learning_rate)
            if learn_alpha
            else alpha
        ), requests

    return update_shard


def _sum_task_stats(
    stats_by_task: dict[int, np.ndarray], k: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Sum tokens per topic, document counts and log topic proportions in task order, so all shards round identically."""
    sums = sum(map(stats_by_task.get, sorted(stats_by_task)), np.zeros(2 * k + 1))
    return sums[:k], sums[k], sums[k + 1 :]


def _pack_weights(rows: DataFrame, k: int) -> DataFrame:
    block_size = terms_per_init_block(k)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(offset, block_size)
            for batch in batches
            for offset in range(0, len(batch), block_size)
        ):
            terms = block["key"].to_numpy().astype(np.int32)
            weights = block["values"].flatten().to_numpy()
            yield pa.record_batch(
                {"terms": [terms.tobytes()], "weights": [weights.tobytes()]}
            )

    return map_batches(rows, serialize, _PACKED_SCHEMA)


def _unpack_weights(packed_df: DataFrame, k: int) -> DataFrame:
    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, weights in zip(*batch.columns):
                keys = np.frombuffer(terms.as_buffer(), np.int32).astype(np.int64)
                values = matrix_to_arrow(
                    np.frombuffer(weights.as_buffer()).reshape(-1, k)
                )
                yield pa.record_batch({"key": keys, "values": values})

    return map_batches(packed_df, deserialize, WEIGHTS_SCHEMA)
