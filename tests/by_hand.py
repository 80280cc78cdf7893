"""Reference implementations that process one document at a time, independent of the package under test."""

import hashlib
import json
import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tests.tables import read_rows

log_gamma = np.vectorize(math.lgamma)


def tokens(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]{4,}", (text or "").lower())


def hash_review_id(review_id: str, start: int = 0) -> int:
    return int(hashlib.md5(review_id.encode()).hexdigest()[start : start + 8], 16)


def load_reviews(data_dir: str, distinct: bool = False) -> list[dict]:
    """Load the review rows and add their split, smallest corpus size, tokens, tokens without stop words, and terms."""
    rows = read_rows(data_dir, "reviews")
    return _preprocess_reviews(
        data_dir, {row["review_id"]: row for row in rows}.values() if distinct else rows
    )


def load_exported_reviews(data_dir: str) -> list[dict]:
    """Load export lines that are JSON objects with a non-null review_id, preprocessed as in ``load_reviews``."""
    rows = []
    for row in read_rows(data_dir, "review_lines"):
        try:
            record = json.loads(row["line"] or "")
        except json.JSONDecodeError:
            continue
        if isinstance(record, dict) and record.get("review_id") is not None:
            rows.append(record)
    return _preprocess_reviews(data_dir, rows)


def select_split(
    documents: list[dict], split: str, column: str = "terms"
) -> list[list[str]]:
    return [document[column] for document in documents if document["split"] == split]


def vocabulary(texts: Iterable[list[str]]) -> dict[str, int]:
    """Return term counts, most frequent first."""
    counts = Counter(term for terms in texts for term in terms)
    return dict(sorted(counts.items(), key=lambda entry: (-entry[1], entry[0])))


def entropy(counts: dict[str, int]) -> float:
    frequencies = np.array(list(counts.values())) / sum(counts.values())
    return -(frequencies * np.log(frequencies)).sum()


def load_saved_model(data_dir: str, name: str) -> tuple[list[str], np.ndarray]:
    rows = [row for row in read_rows(data_dir, "model_terms") if row["model"] == name]
    rows.sort(key=lambda row: row["term_index"])
    return [row["term"] for row in rows], np.array([row["weights"] for row in rows])


def encode_tokens(texts: Iterable[list[str]], terms: Iterable[str]) -> list[list[int]]:
    term_to_index = {term: index for index, term in enumerate(terms)}
    return [
        [term_to_index[token] for token in text if token in term_to_index]
        for text in texts
    ]


def normalize(values: np.ndarray, axis: int = 0) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def estimate_map_mixture(
    token_probs: np.ndarray, pseudo_count: float = 0.5, precision: float = 1e-12
) -> np.ndarray:
    """Estimate the maximum a posteriori (MAP) topic mixture, given P(token|topic) with one row per token."""
    mixture = normalize(np.ones(token_probs.shape[1]))
    while True:
        previous = mixture
        mixture = normalize(
            normalize(token_probs * mixture, axis=1).sum(axis=0) + pseudo_count
        )
        if np.abs(mixture - previous).max() < precision:
            return mixture


def log_likelihood(
    documents: list[list[int]], probabilities: np.ndarray, **mixture_kwargs: float
) -> float:
    token_probs = (probabilities[document] for document in documents)
    return float(
        sum(
            np.log(probs @ estimate_map_mixture(probs, **mixture_kwargs)).sum()
            for probs in token_probs
        )
    )


def gain_over_unigram(
    texts: list[list[str]], terms: list[str], probabilities: np.ndarray
) -> float:
    """Return a lower bound on the topic model's per-token log-likelihood gain over a unigram model, in nats."""
    documents = encode_tokens(texts, terms)
    counts = vocabulary(documents)
    model_log_likelihood = log_likelihood(
        documents, probabilities, pseudo_count=1e-6, precision=1e-3
    )
    return model_log_likelihood / sum(counts.values()) + entropy(counts)


def evaluate_document_completion(
    documents: list[list[int]], probabilities: np.ndarray
) -> tuple[int, int, float | None]:
    """Predict every second token from the rest and return (scored documents, scored tokens, perplexity)."""
    scores = [
        np.log(
            probabilities[document[1::2]]
            @ estimate_map_mixture(probabilities[document[::2]])
        )
        for document in documents
        if len(document) > 1
    ]
    return (
        len(scores),
        sum(map(len, scores)),
        math.exp(-np.concatenate(scores).mean()) if scores else None,
    )


def run_em_iterations(
    documents: list[list[int]], weights: np.ndarray, n_iterations: int
) -> tuple[np.ndarray, list[tuple]]:
    """Run EM with alpha 1.5 and beta 1.1.

    Return P(term|topic) and an (iteration, log likelihood, objective) tuple for each iteration.
    """
    documents = [document for document in documents if document]
    doc_indices = np.repeat(np.arange(len(documents)), list(map(len, documents)))
    term_indices = np.concatenate(documents)
    topics = normalize(weights)
    mixtures = normalize(np.ones((len(documents), weights.shape[1])), axis=1)
    trace = []
    for iteration in range(1, n_iterations + 1):
        responsibilities = normalize(
            mixtures[doc_indices] * topics[term_indices], axis=1
        )
        topics = np.full(topics.shape, 0.1)
        mixtures = np.full(mixtures.shape, 0.5)
        np.add.at(topics, term_indices, responsibilities)
        np.add.at(mixtures, doc_indices, responsibilities)
        topics = normalize(topics)
        mixtures = normalize(mixtures, axis=1)
        log_lik = np.log(
            (mixtures[doc_indices] * topics[term_indices]).sum(axis=1)
        ).sum()
        trace.append(
            (
                iteration,
                log_lik,
                log_lik + 0.1 * np.log(topics).sum() + 0.5 * np.log(mixtures).sum(),
            )
        )
    return topics, trace


def digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 40
    shifted_digamma = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
    )
    return shifted_digamma - (1 / np.add.outer(x, range(40))).sum(-1)


def dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    return digamma(parameters) - digamma(parameters.sum(axis=0))


def dirichlet_kl_divergence(parameters: np.ndarray, prior: float) -> float:
    log_normalizer = math.lgamma(parameters.sum()) - log_gamma(parameters).sum()
    prior_log_normalizer = math.lgamma(prior * len(parameters)) - len(
        parameters
    ) * math.lgamma(prior)
    return (
        log_normalizer
        - prior_log_normalizer
        + ((parameters - prior) * dirichlet_expectation(parameters)).sum()
    )


def infer_posterior(scores: np.ndarray, steps: int) -> np.ndarray:
    """Infer a document's variational parameters (alpha 0.1) from exp(E[ln P(token|topic)]) with one row per token."""
    parameters = np.ones(scores.shape[1])
    for _ in range(steps):
        parameters = 0.1 + normalize(scores * np.exp(digamma(parameters)), axis=1).sum(
            axis=0
        )
    return parameters


def _preprocess_reviews(data_dir: str, rows: Iterable[dict]) -> list[dict]:
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    pos_tags = {row["word"]: row["tag"] for row in read_rows(data_dir, "word_tags")}
    documents = []
    for row in rows:
        raw_tokens = tokens(row.get("text"))
        filtered_tokens = [token for token in raw_tokens if token not in stop_words]
        derived_fields = {
            "split": "train" if hash_review_id(row["review_id"]) % 100 < 80 else "test",
            "size": hash_review_id(row["review_id"], start=8) % 5 + 1,
            "tokens": raw_tokens,
            "kept": filtered_tokens,
            "terms": [
                token for token in filtered_tokens if "NN" in pos_tags.get(token, "NN")
            ],
        }
        documents.append(row | derived_fields)
    return documents
