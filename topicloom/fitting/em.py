"""LDA by MAP expectation-maximisation (Asuncion et al., "On smoothing and inference for topic models", 2009).

Each iteration soft-assigns every token to topics in proportion to P(topic|document) * P(term|topic). A document's new
topic mixture is proportional to its expected topic counts plus alpha - 1, and a term's new weights are its expected
topic counts plus beta - 1.

This implementation is for small corpora: the model and mixtures are broadcast and their updates collected in a single
stage. Larger corpora use ``resident.ResidentEmFit``.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import broadcast_array, map_batches
from topicloom.fitting.resumable import ResumableFit
from topicloom.fitting.slabs import (
    MIX_SCHEMA,
    SLAB_WRITE_OPTIONS,
    load_and_cache_slabs,
    unpack_slabs,
)
from topicloom.fitting.tally import TALLY_SCHEMA, Tally, can_collect
from topicloom.fitting.training_set import TrainingSet
from topicloom.functions.aggregates import total
from topicloom.functions.mixtures import TermFactorAccumulator, run_em_step, log_scores
from topicloom.model import Model, TopicModel
from topicloom.sources import files

# Topic mixtures up to this total size are broadcast like the model. Larger ones stay on the executors.
MAX_BROADCAST_SHARE_BYTES = 1 << 20

# An iteration outputs two kinds of rows: updated topic mixtures per slab and sufficient statistics per task.
_STEP_SCHEMA = pa.unify_schemas([MIX_SCHEMA, TALLY_SCHEMA])
_BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class SlabStore:
    """Storage for a fit's slabs (packed document blocks).

    Topic mixtures are only valid for the slabs they were computed on, so durable checkpoints share one copy of the slabs.
    """

    def __init__(self, train: TrainingSet, folder: str) -> None:
        self.frame = train.slabs
        self._train, self._folder = train, folder
        self._copy: files.UniqueDirectory | None = None

    def save(self, checkpoint_path: str) -> None:
        if self._copy is None:
            self._copy = files.UniqueDirectory(self._train.spark, self._folder, "slabs")
            # Slabs may come from a run with a different task count. Remap them to current task IDs to match the mixtures.
            remapped_df = self.frame.withColumn(
                "task", self.frame["task"] % self._train.tasks
            )
            remapped_df.write.options(**SLAB_WRITE_OPTIONS).parquet(self._copy.path)
        files.write_json(
            self._train.spark,
            f"{checkpoint_path}/slabs.json",
            self._copy.path.rpartition("/")[2],
        )

    def load(self, checkpoint_path: str) -> None:
        train = self._train
        dir_name = files.read_json(self._train.spark, f"{checkpoint_path}/slabs.json")
        self.release()
        self.frame = load_and_cache_slabs(
            train.spark, f"{self._folder}/{dir_name}", train.tasks, train.cells
        )

    def discard(self) -> None:
        if self._copy is not None:
            self._copy.remove()
            self._copy = None

    def release(self) -> None:
        if self.frame is not self._train.slabs:
            self.frame.unpersist()


class EmFit(ResumableFit):
    """EM fit that keeps the model and topic mixtures on the driver, so iterations tolerate executor loss."""

    def __init__(
        self, train: TrainingSet, start: TopicModel, checkpoint_dir: str | None = None
    ) -> None:
        check_em_priors(start)
        super().__init__(train, start, checkpoint_dir)
        self._slabs = SlabStore(train, self.folder)
        self._mixes = MIX_SCHEMA.empty_table()
        self._broadcasts: list[Broadcast] = []

    def __exit__(self, *exc_info: object) -> None:
        super().__exit__(*exc_info)
        self._slabs.release()

    @staticmethod
    def suits(train: TrainingSet, start: Model) -> bool:
        """Return whether the model and topic mixtures are small enough to collect and broadcast every iteration."""
        can_broadcast_mixtures = (
            8 * start.k * train.documents <= MAX_BROADCAST_SHARE_BYTES
        )
        return (
            can_broadcast_mixtures
            and isinstance(start, TopicModel)
            and can_collect(train.tasks, start.weights)
        )

    def measure(self) -> tuple[float, float]:
        """Return the corpus log likelihood and the MAP objective under the current mixtures and topics."""
        model = self.model
        log_likelihood_fn = _make_log_likelihood_fn(
            self._broadcast(model.probabilities), model.alpha
        )
        partial_sums_df = self._map_documents(
            log_likelihood_fn, "log_likelihood double, share_prior double"
        )
        log_likelihood, mixture_log_prior = partial_sums_df.agg(
            total("log_likelihood"), total("share_prior")
        ).collect()[0]
        topic_log_prior = (model.beta - 1) * float(np.log(model.probabilities).sum())
        return log_likelihood, log_likelihood + mixture_log_prior + topic_log_prior

    def discard_checkpoint(self) -> None:
        super().discard_checkpoint()
        self._slabs.discard()

    def _map_documents(
        self, func: _BatchFunction, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to the slabs, with their current topic mixtures appended as the ``mixes`` column."""
        mixtures_bc = self._broadcast(self._mixes)

        def append_mixtures(batch: pa.RecordBatch) -> pa.RecordBatch:
            indices = pc.index_in(batch["slab"], mixtures_bc.value["slab"])
            return batch.append_column(
                "mixes", mixtures_bc.value["mixes"].combine_chunks().take(indices)
            )

        return map_batches(
            self._slabs.frame,
            lambda batches: func(map(append_mixtures, batches)),
            schema,
        )

    def _step(self) -> TopicModel:
        model = self.model
        probabilities = self.model.probabilities
        e_step_fn = _make_e_step_fn(self._broadcast(probabilities), model.alpha)
        rows = self._map_documents(e_step_fn, from_arrow_schema(_STEP_SCHEMA)).toArrow()
        is_stats_row = pc.field("factors").is_valid()
        self._mixes = rows.filter(~is_stats_row).select(MIX_SCHEMA.names)
        stats = Tally(*probabilities.shape).add_rows(
            rows.filter(is_stats_row).to_batches()
        )
        return replace(model, weights=probabilities * stats.factors + (model.beta - 1))

    def _save_documents(self, path: str) -> None:
        if self._scratch is None:
            self._slabs.save(path)
        buffer = BytesIO()
        pq.write_table(self._mixes, buffer)
        files.write_bytes(
            self.train.spark, f"{path}/mixes/part-0.parquet", buffer.getvalue()
        )
        self._release()

    def _load_documents(self, path: str) -> None:
        self._slabs.load(path)
        self._mixes = (
            self.train.spark.read.schema(from_arrow_schema(MIX_SCHEMA))
            .parquet(f"{path}/mixes")
            .toArrow()
        )

    def _release(self) -> None:
        while self._broadcasts:
            self._broadcasts.pop().destroy()

    def _broadcast(self, array: np.ndarray) -> Broadcast:
        self._broadcasts.append(broadcast_array(self.train.spark, array))
        return self._broadcasts[-1]


def check_em_priors(model: Model) -> None:
    if min(model.alpha.min(), model.beta) <= 1:
        raise ValueError("EM needs a model whose alpha and beta are above 1")


def _make_e_step_fn(probabilities_bc: Broadcast, alpha: np.ndarray) -> _BatchFunction:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = Tally(*probabilities_bc.value.shape)
        accumulator = TermFactorAccumulator(stats.factors)
        for batch in batches:
            slabs = unpack_slabs(batch, len(alpha))
            updated_mixtures = [
                run_em_step(probabilities_bc.value, *slab, alpha, accumulator).tobytes()
                for slab in slabs
            ]
            null_columns = [pa.nulls(len(batch), field.type) for field in TALLY_SCHEMA]
            yield pa.record_batch(
                [
                    batch["task"],
                    batch["slab"],
                    pa.array(updated_mixtures, pa.binary()),
                    *null_columns,
                ],
                _STEP_SCHEMA,
            )
        accumulator.finish()
        yield stats.row(_STEP_SCHEMA)

    return run_e_step


def _make_log_likelihood_fn(
    probabilities_bc: Broadcast, alpha: np.ndarray
) -> _BatchFunction:
    def compute_log_likelihood(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_likelihood = mixture_log_prior = 0.0
        for batch in batches:
            for term_indices, counts, mixtures in unpack_slabs(batch, len(alpha)):
                log_likelihood += log_scores(
                    probabilities_bc.value.take(term_indices, axis=0), counts, mixtures
                ).sum()
                mixture_log_prior += ((alpha - 1) * np.log(mixtures)).sum()
        yield pa.record_batch(
            {"log_likelihood": [log_likelihood], "share_prior": [mixture_log_prior]}
        )

    return compute_log_likelihood
