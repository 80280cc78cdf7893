"""Document scoring with a trained model.

The DataFrame functions replace the content columns (``text``, ``terms`` or a count vector) with their results and
preserve all other columns. Out-of-vocabulary terms are ignored. An in-memory model is broadcast, which avoids a shuffle
and supports streaming; a sharded model is joined to blocks of documents and produces the same results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position

from topicloom.cluster import broadcast_array
from topicloom.functions.bags import Bags, Occurrences, matrix_to_arrow
from topicloom.functions.dirichlet import dirichlet_kl_divergence, dirichlet_expectation
from topicloom.functions.mixtures import (
    log_scores,
    estimate_map_mixture,
    infer_posterior_parameters,
)
from topicloom.model import Model, TopicModel, expected_scores
from topicloom.operators.vectors import (
    VECTOR_FIELDS,
    Encoder,
    build_count_vectors,
    map_document_content,
    get_batch_terms,
)
from topicloom.sharded_model import ShardedModel

# Prior for maximum a posteriori (MAP) mixtures when the model's own is unsuitable: MAP estimation requires alpha > 1,
# and comparing models requires the same prior for all of them.
NEUTRAL_ALPHA = 1.5
_COMPLETION_FIELDS = "scored_tokens array<int>, log_likelihood array<double>"


def infer_topic_mixes(documents: DataFrame, model: Model) -> DataFrame:
    """Return each document's token count (``tokens``), MAP topic mixture (``mix``) and ``log_likelihood``.

    Documents without tokens get a uniform mixture.
    """
    alpha = model.alpha if (model.alpha > 1).all() else NEUTRAL_ALPHA

    def score(bags: Bags, probabilities: np.ndarray) -> list[pa.Array]:
        mixtures = bag_mixes(bags, probabilities, alpha)
        log_likelihoods = bag_likelihoods(bags, probabilities, mixtures)
        return [
            pa.array(bags.tokens, pa.int32()),
            matrix_to_arrow(mixtures),
            pa.array(log_likelihoods),
        ]

    result_schema = "tokens int, mix array<double>, log_likelihood double"
    return _score_documents(
        documents,
        model,
        lambda weights, totals: [weights / totals],
        score,
        result_schema,
    )


def dominant_topic(mixture_col: Column | str = "mix") -> Column:
    """Return the zero-based index of the topic with the largest proportion, breaking ties by lowest index."""
    return (array_position(mixture_col, array_max(mixture_col)) - 1).cast("int")


def score_document_completion(
    documents: DataFrame, models: Sequence[TopicModel]
) -> DataFrame:
    """Infer a topic mixture from each document's 1st, 3rd, ... terms and score the held-out terms.

    All models are evaluated in a single pass; ``scored_tokens`` and ``log_likelihood`` have one element per model. Only
    each model's P(term|topic) is used, so the results are comparable across optimizers and priors.
    """
    spark = documents.sparkSession
    pattern = models[0].pattern
    if any(model.pattern != pattern for model in models):
        raise ValueError(
            "models that cut text into different tokens cannot be compared"
        )
    broadcasts = [
        (Encoder(spark, model.vocabulary), broadcast_array(spark, model.probabilities))
        for model in models
    ]

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        n_tokens = np.zeros((len(batch), len(broadcasts)), np.int32)
        log_likelihoods = np.zeros((len(batch), len(broadcasts)))
        terms = get_batch_terms(batch)
        for i, (encoder, probabilities) in enumerate(broadcasts):
            n_tokens[:, i], log_likelihoods[:, i] = _score_completion(
                encoder.occurrences(terms), probabilities.value
            )
        return [matrix_to_arrow(n_tokens), matrix_to_arrow(log_likelihoods)]

    return map_document_content(documents, _COMPLETION_FIELDS, score, pattern)


def score_document_completion_sharded(
    documents: DataFrame, model: ShardedModel
) -> DataFrame:
    """Compute the same scores as ``score_document_completion`` for a single sharded model."""
    totals = model.totals

    def encode(df: DataFrame) -> DataFrame:
        encoder = Encoder(df.sparkSession, model.vocabulary)
        return map_document_content(
            df,
            VECTOR_FIELDS,
            lambda batch: encoder.occurrences(get_batch_terms(batch))
            .cells()
            .to_arrow(),
            model.pattern,
        )

    def score(cells: Bags, weights: np.ndarray) -> list[pa.Array]:
        return [
            matrix_to_arrow(metric[:, None])
            for metric in _score_completion(
                Occurrences.from_cells(cells), weights / totals
            )
        ]

    return model.score_often(documents, encode, _COMPLETION_FIELDS, score)


def compute_variational_bounds(
    documents: DataFrame, model: Model, steps: int
) -> DataFrame:
    """Return each document's token count (``tokens``) and evidence lower bound (``bound``) after ``steps`` updates."""
    alpha = model.alpha

    def score(bags: Bags, scores: np.ndarray, log_maxima: np.ndarray) -> list[pa.Array]:
        return [
            pa.array(bags.tokens, pa.int32()),
            pa.array(bag_bounds(bags, scores, log_maxima, alpha, steps)),
        ]

    return _score_documents(
        documents, model, expected_scores, score, "tokens int, bound double"
    )


def bag_bounds(
    bags: Bags,
    scores: np.ndarray,
    log_maxima: np.ndarray,
    alpha: np.ndarray,
    steps: int,
) -> np.ndarray:
    bounds = np.zeros(bags.documents)
    for rows, terms, counts in bags.slabs(k=len(alpha)):
        weights = scores.take(terms, axis=0)
        posterior = infer_posterior_parameters(
            weights, counts, alpha, steps, tolerance=0.0
        )
        data_term = log_scores(
            weights, counts, np.exp(dirichlet_expectation(posterior))
        )
        bounds[rows] = (
            data_term
            + (counts * log_maxima[terms]).sum(axis=1)
            - dirichlet_kl_divergence(posterior, alpha)
        )
    return bounds


def bag_mixes(
    bags: Bags, probabilities: np.ndarray, alpha: float | np.ndarray
) -> np.ndarray:
    k = probabilities.shape[1]
    mixtures = np.full((bags.documents, k), 1 / k)
    for rows, terms, counts in bags.slabs(k=k):
        mixtures[rows] = estimate_map_mixture(
            probabilities.take(terms, axis=0), counts, alpha
        )
    return mixtures


def bag_likelihoods(
    bags: Bags, probabilities: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    log_likelihoods = np.zeros(bags.documents)
    for rows, terms, counts in bags.slabs(k=mixtures.shape[1]):
        log_likelihoods[rows] = log_scores(
            probabilities.take(terms, axis=0), counts, mixtures[rows]
        )
    return log_likelihoods


def _score_completion(
    occurrences: Occurrences, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    observed, held_out = (half.bags() for half in occurrences.halves())
    return held_out.tokens, bag_likelihoods(
        held_out, probabilities, bag_mixes(observed, probabilities, NEUTRAL_ALPHA)
    )


def _score_documents(
    documents: DataFrame,
    model: Model,
    transform_weights: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    score: Callable[..., list[pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Apply ``score`` to the documents as bags of words.

    ``score`` also receives the per-term arrays that ``transform_weights`` derives from the weights and topic totals.
    """
    if isinstance(model, ShardedModel):
        vectors = build_count_vectors(documents, model.vocabulary, model.pattern)
        totals = model.totals
        return model.score(
            vectors,
            result_schema,
            lambda bags, weights: score(bags, *transform_weights(weights, totals)),
        )

    spark = documents.sparkSession
    encoder = Encoder(spark, model.vocabulary)
    broadcasts = [
        broadcast_array(spark, array)
        for array in transform_weights(model.weights, model.weights.sum(axis=0))
    ]

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return score(encoder.bags(batch), *(array.value for array in broadcasts))

    return map_document_content(documents, result_schema, score_batch, model.pattern)
