"""EM and online optimizers for models too large for a task to hold even its own shard.

The computation and results match the unsharded optimizers. Each document block is processed with only the model rows
for its terms, and the block results are aggregated by term. Only the k topic totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from topicloom.fitting.em import check_em_priors
from topicloom.fitting.online import Schedule, update_alpha
from topicloom.fitting.resumable import ResumableFit
from topicloom.fitting.training_set import TrainingSet
from topicloom.functions.aggregates import total
from topicloom.functions.bags import Bags, matrix_to_arrow
from topicloom.functions.dirichlet import dirichlet_expectation
from topicloom.functions.mixtures import (
    add_term_factors,
    log_scores,
    infer_posterior_parameters,
    normalize,
    token_ratios,
    topic_totals,
)
from topicloom.model import expected_scores, init_random_weights, terms_per_init_block
from topicloom.settings import EM, MINI_BATCHES, RunSettings
from topicloom.sharded_model import (
    WEIGHTS_SCHEMA,
    BlockFunction,
    ShardedModel,
    column_sums,
    assign_blocks,
)
from topicloom.sources.files import UniqueDirectory
from topicloom.sources.tables import write_table


def init_random_model(train: TrainingSet, settings: RunSettings) -> ShardedModel:
    """Initialize a sharded model with the same weights as ``TopicModel.random``, generated on the executors."""
    model_dir = UniqueDirectory(train.spark, train.folder, "start").path
    weights_df = write_table(
        _generate_random_weights(train, settings), model_dir, "model"
    )
    hyperparams = (
        settings.optimizer,
        np.full(settings.k, settings.alpha, dtype=float),
        settings.beta,
    )
    return ShardedModel(
        train.vocabulary,
        weights_df,
        column_sums(weights_df),
        model_dir,
        *hyperparams,
        seed=settings.seed,
    )


class ShardedFit(ResumableFit):
    """Fits a sharded model and writes each iteration to storage. The latest model lives as long as the training set."""

    def __init__(
        self,
        train: TrainingSet,
        start: ShardedModel,
        optimizer: str,
        checkpoint_dir: str | None = None,
        schedule: Schedule = Schedule(),
    ) -> None:
        if optimizer == EM:
            check_em_priors(start)
        super().__init__(train, start, checkpoint_dir, schedule)
        self._optimizer = optimizer
        self._schedule = schedule
        self._latest: UniqueDirectory | None = None
        self._block_folder = UniqueDirectory(train.spark, train.folder, "blocks")
        blocks_df = assign_blocks(train.mini_batches, start.k)
        self._blocks = write_table(
            blocks_df, self._block_folder.path, "vectors", partition_by="batch"
        )
        self._mixes = start.rows.limit(0)

    def measure(self) -> tuple[float, float]:
        """Return the log-likelihood and the unnormalized log-posterior, as in ``EmFit.measure``."""
        model = self.model
        totals = self.model.totals
        alpha = self.model.alpha
        schema = "log_likelihood double, share_prior double"
        metrics_df = model.apply(
            self._blocks, _make_log_likelihood_fn(totals, alpha), schema, self._mixes
        )
        log_likelihood, mixture_log_prior = metrics_df.agg(
            total("log_likelihood"), total("share_prior")
        ).collect()[0]
        topic_log_prior = (model.beta - 1) * model.sum_of(
            lambda weights: np.log(weights / totals)
        )
        return log_likelihood, log_likelihood + mixture_log_prior + topic_log_prior

    def _step(self) -> ShardedModel:
        model, schedule = self.model, self._schedule
        if self._optimizer == EM:
            blocks_df = self._blocks
            block_fn = _make_e_step_fn(model)
            learning_rate = 1.0
            scale = 1
            prior = model.beta - 1
        else:
            blocks_df = self._blocks.filter(
                col("batch") == model.iterations % MINI_BATCHES
            )
            if blocks_df.isEmpty():
                return model
            block_fn = _make_online_inference_fn(model, schedule)
            learning_rate = schedule.rate(model.iterations)
            scale = MINI_BATCHES / schedule.corpus_share
            prior = model.beta
        iteration_dir = UniqueDirectory(
            self.train.spark, self.train.folder, "iteration"
        )
        results_df = model.apply(
            blocks_df, block_fn, f"kind string, {WEIGHTS_SCHEMA}", self._mixes
        )
        results_df = write_table(
            results_df, iteration_dir.path, "found", partition_by="kind"
        )
        token_counts_df, self._mixes, stats_df = (
            results_df.filter(col("kind") == kind).drop("kind")
            for kind in ("tokens", "mixes", "sums")
        )

        # Union the previous rows even when their factor is zero, so terms missing from the corpus stay in the model.
        previous_df = model.rows.withColumn("factor", lit(1 - learning_rate))
        combined_df = token_counts_df.withColumn(
            "factor", lit(learning_rate * scale)
        ).union(previous_df)
        weights_df = write_table(
            _sum_by_term(combined_df, model.k, learning_rate * prior),
            iteration_dir.path,
            "model",
        )
        if self._latest is not None:
            self._latest.remove()
        self._latest = iteration_dir
        model = replace(
            model,
            rows=weights_df,
            totals=column_sums(weights_df),
            folder=iteration_dir.path,
        )
        if self._optimizer == EM or not schedule.learn_alpha:
            return model
        num_docs, *log_share_sums = column_sums(stats_df)
        return replace(
            model,
            alpha=update_alpha(
                model.alpha, np.array(log_share_sums) / num_docs, learning_rate
            ),
        )

    def _save_documents(self, path: str) -> None:
        write_table(self.model.rows, path, "model")
        write_table(self._mixes, path, "mixes")

    def _load_documents(self, path: str) -> None:
        reader = self.train.spark.read.schema(WEIGHTS_SCHEMA)
        weights_df, self._mixes = reader.parquet(f"{path}/model"), reader.parquet(
            f"{path}/mixes"
        )
        self.model = replace(self.model, rows=weights_df)

    def _release(self) -> None:
        self._block_folder.remove()


def _make_e_step_fn(model: ShardedModel) -> BlockFunction:
    totals, alpha = model.totals, model.alpha

    def run_e_step(
        documents: pa.Table,
        terms: np.ndarray,
        bags: Bags,
        weights: np.ndarray,
        state: np.ndarray,
    ) -> pa.Table:
        probabilities = weights / totals
        factors = np.zeros_like(weights)
        mixes = _load_mixtures(state, bags.documents, len(alpha))
        for rows, term_ids, counts in bags.slabs(k=len(alpha)):
            slab_weights = probabilities.take(term_ids, axis=0)
            mix = mixes[rows]
            ratios = token_ratios(slab_weights, counts, mix)
            add_term_factors(factors, term_ids, ratios, mix)
            mixes[rows] = normalize(
                topic_totals(slab_weights, ratios, mix) + (alpha - 1)
            )
        block_key = documents["block"].to_numpy()[:1]
        return pa.concat_tables(
            [
                _to_arrow_table("tokens", terms, probabilities * factors),
                _to_arrow_table("mixes", block_key, mixes),
            ]
        )

    return run_e_step


def _make_log_likelihood_fn(totals: np.ndarray, alpha: np.ndarray) -> BlockFunction:
    def evaluate_block(
        _: pa.Table,
        terms: np.ndarray,
        bags: Bags,
        weights: np.ndarray,
        state: np.ndarray,
    ) -> pa.Table:
        probabilities = weights / totals
        mixes = _load_mixtures(state, bags.documents, len(alpha))
        log_likelihood = sum(
            log_scores(probabilities.take(term_ids, axis=0), counts, mixes[rows]).sum()
            for rows, term_ids, counts in bags.slabs(k=len(alpha))
        )
        return pa.table(
            {
                "log_likelihood": [log_likelihood],
                "share_prior": [((alpha - 1) * np.log(mixes)).sum()],
            }
        )

    return evaluate_block


def _load_mixtures(state: np.ndarray, num_docs: int, k: int) -> np.ndarray:
    """Return a copy of the stored topic mixtures, or uniform mixtures before the first iteration has stored any."""
    return (
        state.reshape(num_docs, k).copy()
        if len(state)
        else np.full((num_docs, k), 1 / k)
    )


def _make_online_inference_fn(model: ShardedModel, schedule: Schedule) -> BlockFunction:
    totals = model.totals
    alpha = model.alpha
    max_steps = schedule.document_steps
    tolerance = schedule.tolerance

    def infer_block(
        documents: pa.Table,
        terms: np.ndarray,
        bags: Bags,
        weights: np.ndarray,
        _: np.ndarray,
    ) -> pa.Table:
        scores = expected_scores(weights, totals)[0]
        factors = np.zeros_like(weights)
        log_share_sums = np.zeros(len(alpha))
        for _, term_ids, counts in bags.slabs(k=len(alpha)):
            slab_scores = scores.take(term_ids, axis=0)
            log_shares = dirichlet_expectation(
                infer_posterior_parameters(
                    slab_scores, counts, alpha, max_steps, tolerance
                )
            )
            add_term_factors(
                factors,
                term_ids,
                token_ratios(slab_scores, counts, np.exp(log_shares)),
                np.exp(log_shares),
            )
            log_share_sums += log_shares.sum(axis=0)
        block_stats = _to_arrow_table(
            "sums", terms[:1], np.append(bags.documents, log_share_sums)
        )
        return pa.concat_tables(
            [_to_arrow_table("tokens", terms, scores * factors), block_stats]
        )

    return infer_block


def _generate_random_weights(train: TrainingSet, settings: RunSettings) -> DataFrame:
    k, seed = settings.k, settings.seed

    def generate_block_weights(key: tuple, terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("key")
        weights = init_random_weights(
            terms["term_count"].to_numpy(), k, seed, key[0].as_py()
        )
        return pa.table({"key": terms["key"], "values": matrix_to_arrow(weights)})

    term_ids = np.arange(len(train.vocabulary))
    terms = pa.table(
        {
            "key": term_ids,
            "part": term_ids // terms_per_init_block(k),
            "term_count": train.vocabulary["term_count"],
        }
    )
    return (
        train.spark.createDataFrame(terms)
        .groupBy("part")
        .applyInArrow(generate_block_weights, WEIGHTS_SCHEMA)
    )


def _sum_by_term(df: DataFrame, k: int, constant: float) -> DataFrame:
    """Compute ``constant + sum(values * factor)`` for each key."""
    block_size = terms_per_init_block(k)

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.full((block_size, k), constant)
        seen = np.zeros(block_size, bool)
        for batch in batches:
            offsets = batch["key"].to_numpy() % block_size
            values = batch["values"].flatten().to_numpy().reshape(-1, k)
            np.add.at(sums, offsets, values * batch["factor"].to_numpy()[:, None])
            seen[offsets] = True
        term_ids = key[0].as_py() * block_size + np.flatnonzero(seen)
        yield pa.record_batch({"key": term_ids, "values": matrix_to_arrow(sums[seen])})

    return (
        df.withColumn("part", expr(f"key div {block_size}"))
        .groupBy("part")
        .applyInArrow(sum_block, WEIGHTS_SCHEMA)
    )


def _to_arrow_table(kind: str, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    values_by_key = matrix_to_arrow(values.reshape(len(keys), -1))
    return pa.table(
        {"kind": pa.repeat(kind, len(keys)), "key": keys, "values": values_by_key}
    )
