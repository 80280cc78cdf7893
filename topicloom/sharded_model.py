"""A sharded topic model for weights too large to broadcast, and loaders for saved models of any size.

The weights are stored as a table with one row per term. Documents are split into blocks, and each block is joined to
the rows of its own terms only, so no node holds more of the model than a single block needs.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import fits_broadcast, map_batches, new_shared_path
from topicloom.functions.bags import Bags
from topicloom.functions.dirichlet import digamma, log_gamma
from topicloom.functions.text import ASCII_TOKEN_PATTERN
from topicloom.model import Model, TopicModel, read_saved_settings, read_saved_terms
from topicloom.operators.topic_terms import describe_topics
from topicloom.operators.vocabulary import collect_vocabulary
from topicloom.settings import EM, SEED, TOP_TERMS, DEFAULT_PRIORS
from topicloom.sources.tables import write_table

# Maximum number of values per block, counting both its terms and its documents.
BLOCK_NUMBERS = 1 << 23
WEIGHTS_SCHEMA = "key bigint, values array<double>"

# Takes a block's documents, its term keys, its bags of words over those terms, the term weights and its stored mixes.
BlockFunction = Callable[[pa.Table, np.ndarray, Bags, np.ndarray, np.ndarray], pa.Table]
# Encoding maps documents to count vectors; scoring maps those vectors and their term weights to output columns.
EncodeFunction = Callable[[DataFrame], DataFrame]
ScoreFunction = Callable[[Bags, np.ndarray], Sequence]


@dataclass(frozen=True, eq=False)
class ShardedModel(Model):
    """A ``TopicModel`` whose weights are stored in the table ``rows``: key (a vocabulary position) and its k values.

    ``totals`` holds the sum of the weights per topic. Documents to be scored are staged in ``folder``.
    """

    vocabulary: pa.Table
    rows: DataFrame
    totals: np.ndarray
    folder: str
    optimizer: str
    alpha: np.ndarray
    beta: float
    iterations: int = 0
    seed: int = SEED
    pattern: str = ASCII_TOKEN_PATTERN

    @property
    def arrays(self) -> dict[str, np.ndarray]:
        return {"totals": self.totals, "alpha": self.alpha}

    def terms(self, spark: SparkSession) -> DataFrame:
        joined_df = self.rows.join(_create_vocabulary_df(spark, self.vocabulary), "key")
        return joined_df.select(
            *self.vocabulary.column_names, col("values").alias("weights")
        )

    def topics(self, spark: SparkSession, count: int = TOP_TERMS) -> DataFrame:
        return describe_topics(
            self.terms(spark).withColumn("model", lit("")), count
        ).drop("model")

    def topics_divergence(self) -> float:
        totals, beta = self.totals, np.array(self.beta)

        def compute_term_divergence(weights: np.ndarray) -> np.ndarray:
            return (
                (weights - beta) * (digamma(weights) - digamma(totals))
                - log_gamma(weights)
                + log_gamma(beta)
            )

        return self.sum_of(compute_term_divergence) + float(
            (log_gamma(totals) - log_gamma(len(self.vocabulary) * beta)).sum()
        )

    def sum_of(self, func: Callable[[np.ndarray], np.ndarray]) -> float:
        """Apply ``func`` to the weights one batch of rows at a time, and sum the results."""
        k = self.k

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = batch["values"].flatten().to_numpy().reshape(-1, k)
                yield pa.record_batch({"values": [[func(weights).sum()]]})

        return float(
            column_sums(
                map_batches(self.rows, compute_partial_sums, "values array<double>")
            )[0]
        )

    def score(
        self, vectors: DataFrame, fields: str, score_fn: ScoreFunction
    ) -> DataFrame:
        """Replace the count vectors with ``fields``, computed by ``score_fn`` from each block and its term weights."""
        passthrough_schema = vectors.drop("term_indices", "term_counts").schema
        schema = StructType(
            passthrough_schema.fields + StructType.fromDDL(fields).fields
        )
        passthrough_cols = passthrough_schema.names
        arrow_schema = to_arrow_schema(schema)

        def score_block(
            documents: pa.Table,
            terms: np.ndarray,
            bags: Bags,
            weights: np.ndarray,
            _: np.ndarray,
        ) -> pa.Table:
            return pa.table(
                [*documents.select(passthrough_cols).columns, *score_fn(bags, weights)],
                schema=arrow_schema,
            )

        blocks = write_table(
            assign_blocks(vectors, self.k), self.folder, f"blocks-{uuid.uuid4().hex}"
        )
        return self.apply(blocks, score_block, schema)

    def score_often(
        self,
        documents: DataFrame,
        encode_fn: EncodeFunction,
        fields: str,
        score_fn: ScoreFunction,
    ) -> DataFrame:
        """Encode and score documents that are reused across models, always with the same ``encode_fn``."""
        return self.score(encode_fn(documents), fields, score_fn)

    def apply(
        self,
        blocks: DataFrame,
        block_fn: BlockFunction,
        schema: StructType | str,
        mixes: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``block_fn`` on each stored block. Terms are deduplicated per block before the join to the weights."""
        k = self.k

        def process_block(documents: pa.Table, block_params: pa.Table) -> pa.Table:
            documents, block_params = documents.sort_by("place"), block_params.sort_by(
                "key"
            )
            is_term = block_params["key"].is_valid()
            terms = block_params["key"].drop_null().to_numpy()
            weights = (
                pc.list_flatten(block_params["values"].filter(is_term))
                .to_numpy()
                .reshape(len(terms), k)
            )
            stored_mixes = pc.list_flatten(
                block_params["values"].filter(pc.invert(is_term))
            ).to_numpy()
            bags = Bags.from_arrow(
                *(
                    documents[name].combine_chunks()
                    for name in ("term_indices", "term_counts")
                )
            )
            return block_fn(
                documents,
                terms,
                bags._replace(terms=terms.searchsorted(bags.terms)),
                weights,
                stored_mixes,
            )

        term = explode(col("term_indices").cast("array<bigint>"))
        params_df = (
            blocks.select(col("block").alias("asker"), term.alias("key"))
            .distinct()
            .join(self.rows, "key")
        )
        if mixes is not None:
            params_df = params_df.unionByName(
                mixes.toDF("asker", "values"), allowMissingColumns=True
            )
        return (
            blocks.groupBy("block")
            .cogroup(params_df.groupBy("asker"))
            .applyInArrow(process_block, schema)
        )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at ``path``: in memory if it can be broadcast, otherwise sharded."""
    terms = read_saved_terms(spark, path)
    if _can_broadcast(terms):
        return TopicModel.load(spark, path)
    settings = read_saved_settings(spark, path)
    model_kwargs = {
        name: settings[name]
        for name in ("optimizer", "beta", "iterations", "seed", "pattern")
    }
    return ShardedModel(
        *_shard_terms(terms), alpha=np.array(settings["alpha"]), **model_kwargs
    )


def build_model_from_terms(terms: DataFrame, optimizer: str = EM) -> Model:
    """Build a model like ``TopicModel.from_terms``, sharding it if it is too large to broadcast."""
    if _can_broadcast(terms):
        return TopicModel.from_terms(terms, optimizer)
    vocabulary, rows, totals, folder = _shard_terms(
        terms.select("term_index", "term", "weights")
    )
    alpha, beta = DEFAULT_PRIORS[optimizer]
    return ShardedModel(
        vocabulary, rows, totals, folder, optimizer, np.full(len(totals), alpha), beta
    )


def to_sharded_model(spark: SparkSession, model: TopicModel) -> ShardedModel:
    """Convert an in-memory model to one whose weights are stored as a table."""
    model_kwargs = {
        name: getattr(model, name)
        for name in ("optimizer", "alpha", "beta", "iterations", "seed", "pattern")
    }
    return ShardedModel(*_shard_terms(model.terms(spark)), **model_kwargs)


def assign_blocks(vectors: DataFrame, k: int) -> DataFrame:
    """Add ``block`` and ``place`` (position within the block), halving batches until they fit the block size limit."""
    max_rows = BLOCK_NUMBERS // k

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if (
            len(batch) > 1
            and len(batch) + pc.count_distinct(batch["term_indices"].flatten()).as_py()
            > max_rows
        ):
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        else:
            yield batch

    def add_block_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in split_batch(batch))
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            block_with_id = block.append_column(
                "block", pa.repeat(block_id, len(block))
            )
            yield block_with_id.append_column("place", pa.array(np.arange(len(block))))

    return map_batches(
        vectors,
        add_block_columns,
        f"{vectors.schema.toDDL()}, block bigint, place bigint",
    )


def column_sums(rows: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the ``values`` arrays."""
    sums = rows.select(posexplode("values")).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(sums)])


def _can_broadcast(terms: DataFrame) -> bool:
    return fits_broadcast(terms.agg(F.sum(size("weights"))).collect()[0][0] or 0)


def _shard_terms(terms: DataFrame) -> tuple[pa.Table, DataFrame, np.ndarray, str]:
    """Write the weights table for ``terms``, and return the model's vocabulary, rows, totals and folder."""
    spark = terms.sparkSession
    vocabulary = collect_vocabulary(terms.drop("weights"))
    folder = new_shared_path(spark, "model")
    keyed_df = terms.join(_create_vocabulary_df(spark, vocabulary), "term_index")
    rows = write_table(
        keyed_df.select("key", col("weights").alias("values")), folder, "model"
    )
    return vocabulary, rows, column_sums(rows), folder


def _create_vocabulary_df(spark: SparkSession, vocabulary: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        vocabulary.append_column("key", pa.array(np.arange(len(vocabulary))))
    )
