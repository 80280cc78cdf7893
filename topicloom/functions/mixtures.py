"""Executor-side routines for the soft assignment of tokens to topics, one slab of documents at a time.

For a slab of ``d`` documents with ``t`` cells each and ``k`` topics, ``terms`` and ``counts`` have shape (d, t),
``weights`` (each cell's term weight per topic) has shape (d, t, k), and the topic mixture ``mix`` has shape (d, k).
Tokens are assigned to topics in proportion to ``mix * weights``, so neither needs to be normalized.
"""

from collections.abc import Callable

import numpy as np

from topicloom.functions.bags import Bags
from topicloom.functions.dirichlet import digamma

# Prevents division by zero when a token's score underflows for every topic.
SCORE_FLOOR = 1e-200
# A MAP mixture has converged once no topic's token total changes by more than this in a step.
MIX_TOLERANCE = 1e-7
MAX_MIX_STEPS = 1_000_000
# At most this many steps use Newton's method, and only while the per-document k * k Hessians fit the element limit.
MAX_NEWTON_STEPS = 100
NEWTON_BATCH_ELEMENTS = 1 << 20
# Number of weights that fit in the CPU cache.
CACHE_BLOCK_ELEMENTS = 1 << 17
# Above this number of topics, sort-based aggregation by term is cheaper than scatter-adding two topics at a time. The
# buffer is sorted and flushed once its number of cells or mixture elements reaches the corresponding limit.
SMALL_K_THRESHOLD = 32
SORTED_CELLS = 1 << 17
SORTED_MIX_NUMBERS = 1 << 19

_Update = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def token_scores(weights: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """Return each cell's score summed over topics. This is its probability if both inputs are probabilities."""
    return (weights @ mix[:, :, None])[:, :, 0] + SCORE_FLOOR


def log_scores(weights: np.ndarray, counts: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """Return the sum of token log scores for each document."""
    return (counts * np.log(token_scores(weights, mix))).sum(axis=1)


def token_ratios(
    weights: np.ndarray, counts: np.ndarray, mix: np.ndarray
) -> np.ndarray:
    """Return each cell's count divided by its score. Its expected count in a topic is ``ratio * mix * weight``."""
    return counts / token_scores(weights, mix)


def topic_totals(
    weights: np.ndarray, ratios: np.ndarray, mix: np.ndarray
) -> np.ndarray:
    """Return the expected token count for each document and topic."""
    return mix * (ratios[:, None] @ weights)[:, 0]


def add_term_factors(
    factors: np.ndarray, terms: np.ndarray, ratios: np.ndarray, mix: np.ndarray
) -> None:
    """Accumulate a slab into ``factors`` (vocabulary, k). A term's expected count in a topic is ``factor * weight``.

    Indexing costs more than the addition, so pairs of topics are packed into complex numbers and added together.
    """
    term_ids = terms.T.ravel().astype(np.intp, copy=False)
    even_k = mix.shape[1] // 2 * 2
    repeated_ratios = np.repeat(ratios.T, 2, axis=1)
    mix_pairs = np.ascontiguousarray(mix[:, :even_k]).view(complex)
    for factor_pair, mix_pair in zip(
        factors[:, :even_k].view(complex).T, np.ascontiguousarray(mix_pairs.T)
    ):
        np.add.at(
            factor_pair,
            term_ids,
            (repeated_ratios * mix_pair.view(float)).ravel().view(complex),
        )
    if even_k < mix.shape[1]:
        np.add.at(factors[:, -1], term_ids, (ratios.T * mix[:, -1]).ravel())


class TermFactorAccumulator:
    """Buffered ``add_term_factors`` over multiple slabs. The factors are complete only after calling ``finish``."""

    def __init__(self, factors: np.ndarray) -> None:
        self._factors = factors
        self._waiting: list[tuple[np.ndarray, ...]] = []
        self._cells = self._documents = 0

    def add(self, terms: np.ndarray, ratios: np.ndarray, mix: np.ndarray) -> None:
        if mix.shape[1] <= SMALL_K_THRESHOLD:
            add_term_factors(self._factors, terms, ratios, mix)
            return
        doc_ids = np.repeat(
            np.arange(self._documents, self._documents + len(mix)), terms.shape[1]
        )
        self._waiting.append((terms.ravel(), doc_ids, ratios.ravel(), mix))
        self._cells, self._documents = self._cells + terms.size, self._documents + len(
            mix
        )
        if (
            self._cells >= SORTED_CELLS
            or self._documents * mix.shape[1] >= SORTED_MIX_NUMBERS
        ):
            self.finish()

    def finish(self) -> np.ndarray:
        if self._waiting:
            terms, doc_ids, ratios, mixes = map(np.concatenate, zip(*self._waiting))
            self._waiting, self._cells, self._documents = [], 0, 0
            packed_keys = np.sort(
                terms.astype(np.int64, copy=False) << 32 | np.arange(len(terms))
            )
            terms = packed_keys >> 32
            order = packed_keys & 0xFFFFFFFF
            term_offsets = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
            # Reuse Bags as an inverted index, with one row of documents per term.
            inverted_index = Bags(
                np.append(term_offsets, len(terms)),
                doc_ids.take(order),
                ratios.take(order),
            )
            for rows, slab_doc_ids, slab_ratios in inverted_index.slabs(
                k=4 * mixes.shape[1]
            ):
                self._factors[terms[term_offsets[rows]]] += (
                    slab_ratios[:, None] @ mixes.take(slab_doc_ids, axis=0)
                )[:, 0]
        return self._factors


def run_em_step(
    probabilities: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    mix: np.ndarray,
    alpha: np.ndarray,
    factors: TermFactorAccumulator,
) -> np.ndarray:
    """Run one EM step on a slab, accumulating into ``factors`` and returning the updated topic mixtures."""
    ratios = np.empty(terms.shape)
    totals = np.empty(mix.shape)
    block_size = max(1, CACHE_BLOCK_ELEMENTS // (terms.shape[1] * len(alpha)))
    for rows in (
        slice(start, start + block_size) for start in range(0, len(terms), block_size)
    ):
        weights = probabilities.take(terms[rows], axis=0)
        ratios[rows] = token_ratios(weights, counts[rows], mix[rows])
        totals[rows] = topic_totals(weights, ratios[rows], mix[rows])
    factors.add(terms, ratios, mix)
    return normalize(totals + (alpha - 1))


def normalize(totals: np.ndarray, axis: int = -1) -> np.ndarray:
    return totals / totals.sum(axis=axis, keepdims=True)


def estimate_map_mixture(
    weights: np.ndarray, counts: np.ndarray, alpha: float | np.ndarray
) -> np.ndarray:
    """Estimate each document's maximum a posteriori (MAP) topic mixture under a Dirichlet prior with ``alpha`` > 1.

    EM steps are cheap and guaranteed to converge, but convergence is slow for long documents. After the first few,
    each EM step is therefore preceded by a Newton step.
    """
    k = weights.shape[2]

    def update_totals(
        step: int, weights: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        use_newton = (
            k <= step < k + MAX_NEWTON_STEPS
            and totals.size * k <= NEWTON_BATCH_ELEMENTS
        )
        mix = _newton_step(weights, counts, totals, alpha - 1) if use_newton else totals
        return (
            alpha - 1 + topic_totals(weights, token_ratios(weights, counts, mix), mix)
        )

    return normalize(
        _settle(weights, counts, update_totals, MAX_MIX_STEPS, MIX_TOLERANCE)
    )


def infer_posterior_parameters(
    weights: np.ndarray,
    counts: np.ndarray,
    alpha: np.ndarray,
    steps: int,
    tolerance: float,
) -> np.ndarray:
    """Infer each document's variational Dirichlet parameters, where ``weights`` are exp(E[ln P(term|topic)])."""

    def update_totals(
        step: int, weights: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        mix = np.exp(digamma(totals))
        return alpha + topic_totals(weights, token_ratios(weights, counts, mix), mix)

    return _settle(weights, counts, update_totals, steps, tolerance)


def infer_bag_posteriors(
    bags: Bags, scores: np.ndarray, alpha: np.ndarray, steps: int, tolerance: float
) -> np.ndarray:
    """Infer posteriors as in ``infer_posterior_parameters`` for any number of documents.

    ``scores`` holds the weights of every term. A few documents need ten times the usual number of steps, so unconverged
    documents are periodically repacked into new slabs to avoid iterating over slabs with almost no active rows.
    """
    result = np.ones((bags.documents, len(alpha)))
    unconverged = np.diff(bags.offsets) > 0
    steps_done = 0
    while steps_done < steps and unconverged.any():
        repack_interval = min(max(6, steps_done // 3), steps - steps_done)
        for rows, terms, counts in bags.slabs(np.flatnonzero(unconverged), len(alpha)):
            weights = scores.take(terms, axis=0)
            counts = 1.0 * counts
            totals = result[rows]
            active = unconverged[rows]
            for _ in range(repack_interval):
                mix = np.exp(digamma(totals))
                updated = alpha + topic_totals(
                    weights, token_ratios(weights, counts, mix), mix
                )
                exceeds_tolerance = (np.abs(updated - totals) > tolerance).any(axis=1)
                np.copyto(totals, updated, where=active[:, None])
                active &= exceeds_tolerance
                if not active.any():
                    break
            result[rows], unconverged[rows] = totals, active
        steps_done += repack_interval
    return result


def _newton_step(
    weights: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    prior: float | np.ndarray,
) -> np.ndarray:
    """Take a Newton step to maximize ``summed log score + prior * ln(totals) - totals``, which is concave in the totals.

    No total is below its prior at the optimum, so each update is clipped to that lower bound.
    """
    scores = token_scores(weights, totals)
    gradient = np.einsum("dtk,dt->dk", weights, counts / scores) + prior / totals - 1
    curvature = (
        np.einsum("dtk,dt->dtk", weights, counts / scores / scores).transpose(0, 2, 1)
        @ weights
    )
    diagonal = np.arange(totals.shape[1])
    curvature[:, diagonal, diagonal] += (
        prior / totals - np.minimum(gradient, 0)
    ) / totals
    return np.maximum(
        totals + np.linalg.solve(curvature, gradient[:, :, None])[:, :, 0], prior
    )


def _settle(
    weights: np.ndarray,
    counts: np.ndarray,
    update_fn: _Update,
    steps: int,
    tolerance: float,
) -> np.ndarray:
    """Run up to ``steps`` fixed-point iterations of ``update_fn`` on the topic totals, initialized to ones.

    Each document converges independently, at the first step that changes none of its totals by more than ``tolerance``.
    """
    result = np.ones((len(weights), weights.shape[2]))
    totals, rows, active = (
        result.copy(),
        np.arange(len(result)),
        np.ones(len(result), dtype=bool),
    )
    counts = counts.astype(float)
    for step in range(steps):
        updated = update_fn(step, weights, counts, totals)
        exceeds_tolerance = np.abs(updated - totals).max(axis=1) > tolerance
        np.copyto(totals, updated, where=active[:, None])
        active &= exceeds_tolerance
        if np.count_nonzero(active) < 0.75 * len(rows):
            result[rows] = totals
            rows, totals, weights, counts, active = (
                array[active] for array in (rows, totals, weights, counts, active)
            )
            if not len(rows):
                break
    result[rows] = totals
    return result
