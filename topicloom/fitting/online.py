"""LDA by online variational Bayes (Hoffman, Blei and Bach, "Online learning for latent Dirichlet allocation", 2010).

Each update runs inference on one mini-batch, scales its sufficient statistics to the full corpus, and moves the model
one step towards that estimate. The corpus is split into twenty fixed mini-batches that are processed round-robin, so
an update reads only its own documents and the result is the same on every cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.cluster import broadcast_array, map_batches
from topicloom.fitting.resumable import ResumableFit
from topicloom.fitting.tally import TALLY_SCHEMA, Tally, can_collect
from topicloom.fitting.training_set import TrainingSet
from topicloom.functions.bags import Bags
from topicloom.functions.dirichlet import dirichlet_expectation, newton_step
from topicloom.functions.mixtures import (
    MAX_MIX_STEPS,
    TermFactorAccumulator,
    infer_bag_posteriors,
    token_ratios,
)
from topicloom.model import Model, TopicModel
from topicloom.settings import MINI_BATCHES


@dataclass(frozen=True)
class Schedule:
    """Learning rate schedule and inference settings for the online optimizer.

    Update t has the learning rate ``(offset + t) ** -decay``. The default offset suits a random initialization, whose
    influence should decay quickly; use a large offset for a trained model. Per-document inference iterates until no
    topic's total changes by more than ``tolerance``, for at most ``document_steps`` iterations. If the training set is
    only a fraction ``corpus_share`` of the full corpus, such as a stream's latest batch, its statistics are divided by
    that fraction and the learning rate is multiplied by it.
    """

    offset: float = 16.0
    decay: float = 0.51
    document_steps: int = MAX_MIX_STEPS
    tolerance: float = 0.001
    learn_alpha: bool = True
    corpus_share: float = 1.0

    def rate(self, completed_updates: int) -> float:
        return self.corpus_share * (self.offset + completed_updates + 1) ** -self.decay


class OnlineFit(ResumableFit):
    """Online training for small models held on the driver. Larger models use ``resident.ResidentOnlineFit``."""

    def __init__(
        self,
        train: TrainingSet,
        start: TopicModel,
        checkpoint_dir: str | None = None,
        schedule: Schedule = Schedule(),
    ) -> None:
        super().__init__(train, start, checkpoint_dir, schedule)
        self._schedule = schedule

    @staticmethod
    def suits(train: TrainingSet, start: Model) -> bool:
        """Return whether the model is small enough to collect to the driver on every update."""
        return isinstance(start, TopicModel) and can_collect(
            train.batch_tasks, start.weights
        )

    def _step(self) -> TopicModel:
        model, schedule = self.model, self._schedule
        scores, _ = model.expected_scores()
        stats = self._tally(model.iterations % MINI_BATCHES, scores)
        if not stats.documents:
            return model
        learning_rate = schedule.rate(model.iterations)
        target_weights = (
            model.beta + MINI_BATCHES / schedule.corpus_share * scores * stats.factors
        )
        model = replace(
            model,
            weights=(1 - learning_rate) * model.weights
            + learning_rate * target_weights,
        )
        if not schedule.learn_alpha:
            return model
        return replace(
            model, alpha=update_alpha(model.alpha, stats.mean_log_shares, learning_rate)
        )

    def _tally(self, batch_id: int, scores: np.ndarray) -> Tally:
        batch_df = self.train.mini_batches.where(f"batch = {batch_id}").coalesce(
            self.train.batch_tasks
        )
        broadcast_scores = broadcast_array(self.train.spark, scores)
        try:
            task_stats_df = _infer_topics(
                batch_df, broadcast_scores, self.model.alpha, self._schedule
            )
            return Tally(*scores.shape).add_rows(task_stats_df.toArrow().to_batches())
        finally:
            broadcast_scores.destroy()


def update_alpha(
    alpha: np.ndarray, mean_log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to ``alpha`` for one mini-batch, unless a component would become non-positive."""
    new_alpha = alpha + learning_rate * newton_step(alpha, mean_log_proportions)
    return new_alpha if (new_alpha > 0).all() else alpha


def infer_bags(
    bags: Bags,
    scores: np.ndarray,
    alpha: np.ndarray,
    max_steps: int,
    tolerance: float,
    factors: TermFactorAccumulator,
) -> np.ndarray:
    """Accumulate tokens into ``factors``. Return the document count and summed expected log topic proportions."""
    doc_stats = np.zeros(1 + len(alpha))
    posteriors = infer_bag_posteriors(bags, scores, alpha, max_steps, tolerance)
    for rows, terms, counts in bags.slabs(k=len(alpha)):
        weights = scores.take(terms, axis=0)
        log_proportions = dirichlet_expectation(posteriors[rows])
        mixtures = np.exp(log_proportions)
        factors.add(terms, token_ratios(weights, counts, mixtures), mixtures)
        doc_stats += np.append(len(rows), log_proportions.sum(axis=0))
    return doc_stats


def _infer_topics(
    vectors_df: DataFrame, scores: Broadcast, alpha: np.ndarray, schedule: Schedule
) -> DataFrame:
    max_steps = schedule.document_steps
    tolerance = schedule.tolerance

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = Tally(*scores.value.shape)
        factors = TermFactorAccumulator(stats.factors)
        for batch in batches:
            bags = Bags.from_arrow(batch["term_indices"], batch["term_counts"])
            stats.overall += infer_bags(
                bags, scores.value, alpha, max_steps, tolerance, factors
            )
        factors.finish()
        yield stats.row()

    return map_batches(vectors_df, infer_partition, from_arrow_schema(TALLY_SCHEMA))
