"""Tests that the executor-side numerical helpers match their mathematical definitions."""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from topicloom.functions import dirichlet, mixtures
from topicloom.functions.assignment import solve_linear_assignment
from topicloom.functions.bags import SLAB_CELLS, Bags, Occurrences
from topicloom.functions.mixtures import estimate_map_mixture

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
POINTS = np.logspace(-6, 9, 200)


def test_special_functions():
    np.testing.assert_allclose(
        dirichlet.log_gamma(POINTS), by_hand.log_gamma(POINTS), rtol=1e-10, atol=1e-10
    )
    np.testing.assert_allclose(
        dirichlet.digamma(POINTS), by_hand.digamma(POINTS), rtol=1e-10, atol=1e-10
    )
    assert dirichlet.trigamma(np.array([0.5, 1.0])) == pytest.approx(
        [math.pi**2 / 2, math.pi**2 / 6], rel=1e-10
    )


@pytest.mark.parametrize(
    "alpha", [[0.05, 0.1, 0.3], [1.0, 1.0], [900.0, 20.0, 3.0, 0.5]]
)
def test_dirichlet_mle_recovers_alpha_from_exact_expectations(alpha):
    alpha = np.array(alpha)
    assert dirichlet.fit_dirichlet_mle(
        alpha / alpha.sum(), by_hand.dirichlet_expectation(alpha)
    ) == pytest.approx(alpha)


@deterministic_settings
@given(
    st.integers(1, 5).flatmap(
        lambda n: st.lists(st.tuples(*[st.integers(0, 3)] * n), min_size=1, max_size=n)
    )
)
def test_linear_assignment_minimizes_cost_and_breaks_ties_lexicographically(costs):
    candidates = permutations(range(len(costs[0])), len(costs))
    best = min(
        candidates,
        key=lambda columns: sum(row[column] for row, column in zip(costs, columns)),
    )
    assert solve_linear_assignment(costs) == list(enumerate(best))


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 2, 3, 50, 700, SLAB_CELLS + 1]), max_size=30))
def test_slabs_contain_each_nonempty_document_intact_exactly_once(lengths):
    vocabulary = pa.array([str(term) for term in range(SLAB_CELLS + 1)])
    texts = [
        [*map(str, range(length)), "unknown", *map(str, range(length // 2))]
        for length in lengths
    ]
    bags = Occurrences.look_up(
        pa.array(texts, pa.list_(pa.string())), vocabulary
    ).bags()
    actual = [
        (row, np.repeat(doc_terms, doc_counts).tolist())
        for rows, terms, counts in bags.slabs()
        for row, doc_terms, doc_counts in zip(rows, terms, counts)
    ]
    assert sorted(actual) == [
        (row, sorted([*range(n), *range(n // 2)])) for row, n in enumerate(lengths) if n
    ]


@pytest.mark.parametrize("alpha", [1.01, 1.5, 30.0])
@pytest.mark.parametrize("longest", [3, 100_000])
@pytest.mark.parametrize("contrast", [0.01, 8.0])
def test_map_mixture_is_stationary_point_on_simplex(alpha, longest, contrast):
    rng = np.random.default_rng(3)
    weights = np.exp(contrast * rng.normal(size=(40, 6, 8)))
    counts = rng.integers(1, longest, size=(40, 6)) * (
        np.arange(6) <= np.arange(40)[:, None] % 6
    )
    mix = estimate_map_mixture(weights, counts, alpha)
    gradient = (
        weights * (counts / (weights * mix[:, None]).sum(axis=2))[..., None]
    ).sum(axis=1) + (alpha - 1) / mix
    np.testing.assert_allclose(mix.sum(axis=1), 1)
    np.testing.assert_allclose(gradient / gradient[:, :1], 1, rtol=2e-5)


@pytest.mark.parametrize("steps", [30, mixtures.MAX_MIX_STEPS])
def test_batching_unconverged_documents_matches_per_slab_inference(steps, monkeypatch):
    rng = np.random.default_rng(5)
    alpha = np.full(10, 0.1)
    digamma_calls = []
    scores = rng.gamma(0.3, size=(500, 10))
    bags = Bags(
        np.arange(4001) * 20, rng.integers(500, size=80_000), np.ones(80_000, np.int32)
    )
    monkeypatch.setattr(
        mixtures,
        "digamma",
        lambda x: digamma_calls.append(len(x)) or dirichlet.digamma(x),
    )
    batched = mixtures.infer_bag_posteriors(bags, scores, alpha, steps, 0.001)
    num_batched_calls = len(digamma_calls)
    for rows, terms, counts in bags.slabs():
        per_slab = mixtures.infer_posterior_parameters(
            scores[terms], counts, alpha, steps, 0.001
        )
        np.testing.assert_allclose(batched[rows], per_slab, rtol=1e-9)
    if steps == mixtures.MAX_MIX_STEPS:
        assert 2 * num_batched_calls < len(digamma_calls) - num_batched_calls


@pytest.mark.parametrize("k", [1, 2, 5, 20, 33])
@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (30, 1), (30, 9)])
def test_term_factors_match_naive_sums_and_skip_sort_for_small_k(k, shape):
    rng = np.random.default_rng(2)
    terms = rng.integers(7, size=shape)
    ratios = rng.random(shape)
    mix = rng.random((shape[0], k))
    expected = np.einsum("dtv,dt,dk->vk", np.eye(7)[terms], ratios, mix)
    sums = np.zeros((7, k))
    accumulator = mixtures.TermFactorAccumulator(sums)
    accumulator.add(terms, ratios, mix)
    assert sums.any() == (k <= 20)
    np.testing.assert_allclose(accumulator.finish(), expected, rtol=1e-12)
