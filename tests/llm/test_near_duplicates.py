"""Test near-duplicate groups against brute-force pairwise comparison, and the statistical properties of signatures."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    tokenize_words,
)
from tests.tables import assert_rows_equal
from topicloom.llm import near_duplicates
from topicloom.llm.components import connected_components
from topicloom.llm.minmax_hash import Banding, compute_band_keys, compute_signatures
from topicloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_groups(
    rows: list[tuple[int, str | None]], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in shingles
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{rng.randrange(10**6)}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    """Build a corpus of near-duplicate test cases.

    Includes exact duplicates, a cluster near the similarity threshold, a chain of overlapping texts, texts that share
    a passage, and pairs at and below the threshold.
    """
    rng = random.Random(0)
    chain_words = generate_words("chain", 400)
    boundary_words = generate_words("border", 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "ONE two\nthree  four",
        *[" ".join(generate_words("copied", 50))] * 60,
    ]
    texts += [
        apply_random_edits(generate_words("cloud", 150), rng.randint(1, 3), rng)
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 240, 8)]
    texts += [
        " ".join(generate_words("passage", 100) + generate_words(seed, 25))
        for seed in range(40)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    "tile_shingles",
    [near_duplicates.TILE_SHINGLES, 12_000],
    ids=["one tile", "many tiles"],
)
def test_groups_match_brute_force(spark, corpus, tile_shingles):
    docs = table(spark, "documents", corpus, clashing=["root", "kept", "bands"])
    assert_rows_equal(
        find_near_duplicate_groups(docs, 85, tile_shingles=tile_shingles),
        brute_force_groups(corpus, 85),
    )


def test_keeps_one_row_per_group(spark):
    text_a, text_b = (" ".join(generate_words(seed, 100)) for seed in (1, 2))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (7, text_b),
        (8, text_b),
        (8, text_b),
        (9, None),
        (None, text_a),
        (None, text_a),
    ]
    docs = table(spark, "documents", rows, clashing=["row", "count", "kept"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (7, text_b), (9, None), (None, text_a), (None, text_a)],
    )


def test_empty_table_has_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (70, 70), (81, 80), (80, 81)], "a bigint, b bigint"
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 60)), (81, 80)],
    )


def test_minmax_hash_is_unbiased_and_banding_has_no_false_negatives():
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 20))
    left = list(elements[:, :18])
    right = list(elements[:, 1:])
    min_matches, max_matches = np.split(
        compute_signatures(left, 128) == compute_signatures(right, 128), 2, axis=1
    )
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.85, 0.85), abs=0.005
    )
    # For the same number of permutations, using both min and max hashes gives about half the variance of MinHash alone.
    assert (
        np.hstack([min_matches, max_matches]).mean(axis=1).var()
        < 0.55 * min_matches.mean(axis=1).var()
    )
    banding = Banding.for_similarity(0.85, 1e-6)
    assert (
        (compute_band_keys(left, banding) == compute_band_keys(right, banding))
        .any(axis=1)
        .all()
    )
