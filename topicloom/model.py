"""Topic model classes, persistence and random initialization."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.functions.bags import SLAB_CELLS, matrix_to_arrow
from topicloom.functions.dirichlet import digamma, dirichlet_kl_divergence
from topicloom.functions.mixtures import normalize
from topicloom.functions.text import ASCII_TOKEN_PATTERN
from topicloom.operators.vocabulary import collect_vocabulary
from topicloom.settings import EM, SEED, TOP_TERMS, DEFAULT_PRIORS, RunSettings
from topicloom.sources import files
from topicloom.sources.tables import records_to_df, write_table

# Symmetric Dirichlet concentration; controls how evenly initialization splits each term's count across topics.
INIT_CONCENTRATION = 10.0
# Pseudocount added to every term-topic weight at initialization, on top of its share of the term count.
INIT_WEIGHT = 1.0
INIT_BLOCK_ELEMENTS = 1 << 20
# Settings are stored in the terms directory so that overwriting the table also removes the stale settings.
SETTINGS_FILE = "terms/_settings.json"


class Model(ABC):
    """Base class for fitted models, with weights either in memory or distributed across the cluster."""

    vocabulary: pa.Table
    optimizer: str
    alpha: np.ndarray
    beta: float
    iterations: int
    seed: int
    pattern: str

    @property
    def k(self) -> int:
        return len(self.alpha)

    @property
    @abstractmethod
    def arrays(self) -> dict[str, np.ndarray]:
        """The in-memory fields that are updated during training."""

    @abstractmethod
    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary with each term's ``weights``."""

    @abstractmethod
    def topics(self, spark: SparkSession, top_n: int = TOP_TERMS) -> DataFrame:
        """Return each topic's top terms as parallel arrays: term_indices, term_weights (probabilities), term_words."""

    @abstractmethod
    def topics_divergence(self) -> float:
        """Return the total Kullback-Leibler divergence of the topics' Dirichlet distributions from their prior."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``terms`` table, then the settings file, which serves as the completion marker."""
        terms = write_table(self.terms(spark), path, "terms")
        settings = {
            "optimizer": self.optimizer,
            "k": self.k,
            "alpha": self.alpha.tolist(),
            "beta": self.beta,
            "iterations": self.iterations,
            "seed": self.seed,
            "pattern": self.pattern,
            "schema": terms.schema.jsonValue(),
        }
        files.write_json(spark, f"{path}/{SETTINGS_FILE}", settings)


@dataclass(frozen=True, eq=False)
class TopicModel(Model):
    """In-memory topic weights, vocabulary and priors. Size is O(vocabulary size * k), independent of corpus size.

    Row i of ``weights`` corresponds to row i of ``vocabulary`` (term_index, term and, after training, term_count). The
    weights are smoothed token counts for EM and Dirichlet parameters for the online optimizer. ``iterations`` is the
    iteration count of the run that produced the model, and ``pattern`` is that run's tokenization regex.
    """

    vocabulary: pa.Table
    weights: np.ndarray
    optimizer: str
    alpha: np.ndarray
    beta: float
    iterations: int = 0
    seed: int = SEED
    pattern: str = ASCII_TOKEN_PATTERN

    @classmethod
    def random(cls, vocabulary: pa.Table, settings: RunSettings) -> "TopicModel":
        """Initialize a model by randomly splitting each term's count across topics.

        Every topic therefore starts close to the corpus frequencies. With uniform initialization, the first topics to
        learn the common terms dominate all documents, and the others never recover.
        """
        step = terms_per_init_block(settings.k)
        blocks = enumerate(
            np.split(
                vocabulary["term_count"].to_numpy(), range(step, len(vocabulary), step)
            )
        )
        weights = np.concatenate(
            [
                init_random_weights(counts, settings.k, settings.seed, i)
                for i, counts in blocks
            ]
        )
        alpha = np.full(settings.k, settings.alpha, dtype=float)
        return cls(
            vocabulary,
            weights,
            settings.optimizer,
            alpha,
            settings.beta,
            seed=settings.seed,
        )

    @classmethod
    def from_terms(cls, terms: DataFrame, optimizer: str = EM) -> "TopicModel":
        """Build a model from a (term_index, term, weights) DataFrame, using the optimizer's default priors."""
        table = collect_vocabulary(terms.select("term_index", "term", "weights"))
        if not len(table):
            raise ValueError("the model has no terms")
        weights = _to_matrix(table["weights"], len(table["weights"][0]))
        alpha, beta = DEFAULT_PRIORS[optimizer]
        return cls(
            table.drop_columns("weights"),
            weights,
            optimizer,
            np.full(weights.shape[1], alpha),
            beta,
        )

    @classmethod
    def unigram(cls, vocabulary: pa.Table) -> "TopicModel":
        """Build the unigram baseline: a single topic weighted by the vocabulary's term frequencies."""
        alpha, beta = DEFAULT_PRIORS[EM]
        return cls(
            vocabulary,
            vocabulary["term_count"].to_numpy()[:, None].astype(float),
            EM,
            np.array([alpha]),
            beta,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        settings = read_saved_settings(spark, path)
        table = collect_vocabulary(read_saved_terms(spark, path))
        return cls(
            table.drop_columns("weights"),
            _to_matrix(table["weights"], settings["k"]),
            settings["optimizer"],
            np.array(settings["alpha"]),
            settings["beta"],
            settings["iterations"],
            settings["seed"],
            settings["pattern"],
        )

    @property
    def arrays(self) -> dict[str, np.ndarray]:
        return {"weights": self.weights, "alpha": self.alpha}

    @property
    def probabilities(self) -> np.ndarray:
        """P(term|topic): the weights normalized so that each topic sums to 1."""
        return normalize(self.weights, axis=0)

    def expected_scores(self) -> tuple[np.ndarray, np.ndarray]:
        return expected_scores(self.weights, self.weights.sum(axis=0))

    def terms(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.vocabulary.append_column("weights", matrix_to_arrow(self.weights))
        )

    def top_terms(self, top_n: int = TOP_TERMS) -> Iterator[dict]:
        """Yield each topic's most probable terms as a row of the ``topics`` DataFrame."""
        for topic, probabilities in enumerate(self.probabilities.T):
            top_indices = np.argsort(-probabilities, kind="stable")[:top_n]
            top_vocabulary = self.vocabulary.take(top_indices).to_pydict()
            yield {
                "topic": topic,
                "term_indices": top_vocabulary["term_index"],
                "term_weights": probabilities[top_indices].tolist(),
                "term_words": top_vocabulary["term"],
            }

    def topics(self, spark: SparkSession, top_n: int = TOP_TERMS) -> DataFrame:
        schema = "topic int, term_indices array<int>, term_weights array<double>, term_words array<string>"
        return records_to_df(spark, self.top_terms(top_n), schema)

    def topics_divergence(self) -> float:
        return float(
            dirichlet_kl_divergence(
                self.weights.T, np.full(len(self.weights), self.beta)
            ).sum()
        )


def terms_per_init_block(k: int) -> int:
    """Return the terms per initialization block. Sampling by block makes the weights independent of sharding."""
    return max(1, INIT_BLOCK_ELEMENTS // k)


def init_random_weights(
    term_counts: np.ndarray, k: int, seed: int, block_index: int
) -> np.ndarray:
    rng = np.random.Generator(np.random.PCG64(seed).jumped(block_index))
    return INIT_WEIGHT + term_counts[:, None] * rng.dirichlet(
        np.full(k, INIT_CONCENTRATION), len(term_counts)
    )


def expected_scores(
    weights: np.ndarray, topic_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exp(E[ln P(term|topic)]) with the weights as Dirichlet parameters, rescaled to avoid underflow.

    Return each term's scores divided by their maximum, along with the log of that maximum.
    """
    # Processing blocks that fit in the CPU cache is several times faster than processing the whole matrix at once.
    blocks = np.array_split(weights, 1 + weights.size // SLAB_CELLS)
    log_scores = np.concatenate([digamma(block) for block in blocks]) - digamma(
        topic_totals
    )
    max_log_scores = log_scores.max(axis=1)
    return np.exp(log_scores - max_log_scores[:, None]), max_log_scores


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at ``path``."""
    return files.exists(spark, f"{path}/{SETTINGS_FILE}")


def read_saved_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``terms`` table of a saved model."""
    return spark.read.schema(
        StructType.fromJson(read_saved_settings(spark, path)["schema"])
    ).parquet(f"{path}/terms")


def read_saved_settings(spark: SparkSession, path: str) -> dict:
    settings = files.read_json(spark, f"{path}/{SETTINGS_FILE}")
    if settings is None:
        raise FileNotFoundError(f"no complete model at {path}")
    return {"pattern": ASCII_TOKEN_PATTERN} | settings


def _to_matrix(rows: pa.ChunkedArray, k: int) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), k)
