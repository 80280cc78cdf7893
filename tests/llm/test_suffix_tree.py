"""Tests for the suffix tree against a dict-based reference implementation, and on held-out text."""

import math
import random
from collections import Counter
from functools import cache

import pytest

from tests.llm.rows import documents, make_edge_case_rows, table, tokenize_words
from tests.tables import assert_rows_equal
from topicloom.llm import bloom, suffix_tree
from topicloom.llm.suffix_tree import END_TOKEN, score_texts, train_suffix_tree


class ReferenceSuffixTree:
    def __init__(
        self,
        texts: list[str | None],
        depth: int = 3,
        min_count: int = 4,
        smoothing: float = 8.0,
    ) -> None:
        texts = [(*tokenize_words(text), END_TOKEN) for text in texts]
        self.counts = Counter(
            text[i : i + n]
            for text in texts
            for n in range(1, depth + 2)
            for i in range(len(text) - n + 1)
        )
        self.tokens = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = sum(map(len, texts))
        self.depth = depth
        self.min_count = min_count
        self.smoothing = smoothing
        self.distribution = cache(self._distribution)

    def _distribution(self, context: tuple[str, ...]) -> dict[str | None, float]:
        """Return next-token probabilities over the vocabulary, with None as the out-of-vocabulary token."""
        if not context:
            total = self.n_tokens + 0.5 * (len(self.tokens) + 1)
            return {
                token: (self.counts[token,] + 0.5) / total
                for token in [*self.tokens, None]
            }
        parent = self.distribution(context[1:])
        context_count = self.counts[context]
        next_counts = {
            token: count
            for token in self.tokens
            if (count := self.counts[*context, token]) >= self.min_count
        }
        escape = context_count - sum(next_counts.values()), 1 - sum(
            parent[token] for token in next_counts
        )
        bins = [
            *((count, parent[token]) for token, count in next_counts.items()),
            escape,
        ]
        divergence = sum(
            count * math.log(count / (context_count * prob))
            for count, prob in bins
            if count
        )
        if divergence <= len(bins) * math.log(self.n_tokens + 1) / 2:
            return parent
        counts = {
            token: next_counts.get(token, escape[0] * prob / escape[1])
            for token, prob in parent.items()
        }
        return {
            token: (counts[token] + self.smoothing * parent[token])
            / (context_count + self.smoothing)
            for token in parent
        }

    def figures(self, text: str | None) -> tuple[int, int, float, float]:
        tokens = tuple(
            token if self.counts[token,] else None
            for token in (*tokenize_words(text), END_TOKEN)
        )

        def score(depth: int) -> float:
            probs = (
                self.distribution(tokens[max(i - depth, 0) : i])[token]
                for i, token in enumerate(tokens)
            )
            return sum(map(math.log10, probs))

        return (
            len(tokens),
            len(tokens) - tokens.count(None),
            score(0),
            score(self.depth),
        )


class FrequencyPrunedReferenceTree(ReferenceSuffixTree):
    """Reference tree that prunes contexts whose relative frequency is below ``min_probability``."""

    def __init__(self, texts: list[str | None], min_probability: float) -> None:
        super().__init__(texts)
        self.min_seen = min_probability * self.n_tokens

    def _distribution(self, context: tuple[str, ...]) -> dict[str | None, float]:
        if context and self.counts[context] < self.min_seen:
            return self.distribution(context[1:])
        return super()._distribution(context)


def with_phrases(seed: int) -> str:
    """Generate random words mixed with phrases whose last word takes a three-word context to predict."""
    rng = random.Random(seed)
    fragments = [
        "red big old fox",
        "Blue big old whale",
        *"abcdef",
        f"rare{rng.randrange(300)}",
    ]
    return " ".join(rng.choices(fragments, k=rng.randint(0, 25)))


@pytest.mark.parametrize(
    "training",
    [[*map(with_phrases, range(150)), None, "one", "one"], ["one two", ""], []],
    ids=["phrases", "few", "none"],
)
def test_scores_match_reference(spark, training):
    rows = [
        *make_edge_case_rows(),
        *((seed, with_phrases(seed)) for seed in range(140, 170)),
    ]
    tree = train_suffix_tree(documents(spark, training, clashing=["count"]))
    reference = ReferenceSuffixTree(training)
    scores_df = score_texts(
        table(
            spark,
            "documents",
            rows,
            clashing=["score", "variant", "tokens", "row", "rare"],
        ),
        tree,
    )
    assert_rows_equal(
        scores_df, [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    )
    assert (tree.n_tokens, tree.n_distinct) == (
        reference.n_tokens,
        len(reference.tokens),
    )
    if not training:
        assert_rows_equal(score_texts(documents(spark, []), tree), [])


def test_frequent_context_predicts_low_frequency_words(spark):
    training = [*["ripe apple", "ripe pear", "ripe plum"] * 30, *["filler " * 9] * 73]
    tree = train_suffix_tree(documents(spark, training), min_probability=0.05)
    reference = FrequencyPrunedReferenceTree(training, 0.05)
    texts = ["ripe pear", "ripe filler", "ripe unseen"]
    assert reference.distribution(("ripe",))["pear"] > 0.3
    assert_rows_equal(
        score_texts(documents(spark, texts), tree),
        [(i, *reference.figures(text)) for i, text in enumerate(texts)],
    )


@pytest.mark.parametrize("min_probability", [0.004, 0.02, 0.06])
def test_min_probability_prunes_contexts_but_not_continuations_at_any_depth(
    spark, min_probability
):
    def generate_text_with_varied_endings(seed: int) -> str:
        rng = random.Random(seed)
        words = with_phrases(seed).split()
        return " ".join(
            f"{word}{rng.randrange(6)}" if word in ("fox", "whale") else word
            for word in words
        )

    training = list(map(generate_text_with_varied_endings, range(150)))
    rows = [
        *make_edge_case_rows(),
        *((seed, generate_text_with_varied_endings(seed)) for seed in range(140, 170)),
    ]
    tree = train_suffix_tree(
        documents(spark, training), min_probability=min_probability
    )
    reference = FrequencyPrunedReferenceTree(training, min_probability)
    scores_df = score_texts(table(spark, "documents", rows), tree)
    assert_rows_equal(
        scores_df, [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    )


def test_retains_only_informative_contexts_and_improves_held_out_score():
    iid_tree = ReferenceSuffixTree(
        [" ".join(random.Random(0).choices("abcdef", k=3000))]
    )
    unigram_probs = iid_tree.distribution(())
    assert all(
        iid_tree.distribution(context[:3]) == unigram_probs
        for context in iid_tree.counts
    )
    reference = ReferenceSuffixTree(list(map(with_phrases, range(150))))
    assert (
        reference.distribution(("big", "old"))["fox"]
        < 0.6
        < 0.95
        < reference.distribution(("red", "big", "old"))["fox"]
    )
    contexts = list(reference.counts)[:200]
    assert all(
        sum(reference.distribution(context[:3]).values()) == pytest.approx(1)
        for context in contexts
    )
    _, _, base_score, score = map(
        sum, zip(*(reference.figures(with_phrases(seed)) for seed in range(200, 250)))
    )
    assert 0.7 * base_score < score < 0


def test_bloom_filter_drops_unknown_words_before_join_and_saturation_preserves_scores(
    spark, monkeypatch
):
    training = list(map(with_phrases, range(150)))
    text = " ".join(f"rare{i}" for i in range(5000))
    tree = train_suffix_tree(documents(spark, training))
    expected = [(0, *ReferenceSuffixTree(training).figures(text))]
    original_store, stored_dfs = suffix_tree.store, []
    monkeypatch.setattr(
        suffix_tree,
        "store",
        lambda df, name: stored_dfs.append(original_store(df, name)) or stored_dfs[-1],
    )
    assert_rows_equal(score_texts(documents(spark, [text]), tree), expected)
    assert len(stored_dfs[-1].first().wanted) < 500
    monkeypatch.setattr(bloom, "MAX_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "MAX_HASHED_ROWS", 0)
    assert_rows_equal(score_texts(documents(spark, [text]), tree), expected)
