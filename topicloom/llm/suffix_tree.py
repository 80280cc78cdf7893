"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a smoothed unigram model. Its vocabulary grows with the corpus, so it is kept as a table. Below the root,
a context of up to ``max_depth`` words is a candidate if it is frequent, and is retained if its next-token distribution
diverges significantly from that of its longest retained suffix. Each token is scored using the longest retained suffix
of the preceding words.

All counts are exact and cover the full training set. A sequence is frequent if its count is at least a fraction
``min_probability`` of all tokens, so a level holds at most ``1 / min_probability`` sequences. This threshold only
selects the candidates: their continuations are counted and tested as tables, however low their relative frequency.

Scoring reads the texts once. Frequent sequences form the head of the tree, which is broadcast. The remaining words and
continuations form the tail, and each is joined once per text that contains it. No tail entry is a hot key in the
training data, and adaptive query execution handles skew in other data. Most lookups that miss the head also miss the
tail, so a Bloom filter drops them before the join.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    when,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.bloom import build_filter, might_contain, splitmix64_hash
from topicloom.llm.slabs import (
    derive_columns,
    lookup_sorted,
    map_chunks,
    lengths_to_offsets,
)
from topicloom.llm.tables import store
from topicloom.llm.words import Words, lookup_word_indices, tokenize_whitespace

# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = ""
PSEUDO_COUNT = 0.5
MIN_PROBABILITY = 1e-7
# Scoring holds about twenty numbers per token in memory, so it uses smaller chunks than counting.
_COUNTING_SLAB_BYTES = 4 << 20
_SCORING_SLAB_BYTES = 2 << 20
# Maximum tail rows per partition for a shuffle hash join, which avoids sorting the lookups.
MAX_HASHED_ROWS = 1_000_000
# A key's low 32 bits hold a frequent token's index or this sentinel. Only sentinel rows populate the ``token`` column.
_RARE_TOKEN_ID = 0xFFFFFFFF


class Level(NamedTuple):
    """Frequent sequences of one length, each consisting of a context and the next token.

    Gains and escapes are log10 of the factor by which a context scales its suffix's prediction; 0 for pruned contexts.
    """

    keys: (
        np.ndarray
    )  # context << 32 | token, ascending; a context's ID is its index in the parent level
    gains: np.ndarray  # per key
    escapes: (
        np.ndarray
    )  # per context; applies to tokens that are in neither this level nor the tail
    has_tail: np.ndarray  # per context


class SuffixTree(NamedTuple):
    tail: DataFrame  # key, token, lift (log10 factor relative to the escape, or to an unknown word at the root)
    n_tokens: int
    n_distinct: int
    frequent: pa.Table  # token, count
    levels: list[Level]

    @property
    def total(self) -> float:
        """The unigram denominator: the sum of all counts and pseudo-counts, including one for unknown words."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_probability: float = 1e-6,
    min_count: int = 4,
    smoothing: float = 8.0,
) -> SuffixTree:
    """Train a suffix tree on the ``text`` column, using one pass for word counts and one per level.

    Regardless of corpus size, a token that follows a context at least ``min_count`` times gets its own estimate. Other
    tokens split the context's remaining count according to its suffix's distribution. A retained context's counts are
    smoothed with ``smoothing`` pseudo-counts in total, spread over the same distribution.
    A null text is treated as empty and has only the end token. Duplicate rows are all counted. Empty input produces a
    root-only tree.
    """
    if min_probability < MIN_PROBABILITY or smoothing <= 0:
        raise ValueError(
            f"min_probability must be at least {MIN_PROBABILITY}, and smoothing positive"
        )
    texts, count = docs.select("text"), col("count")
    counts = store(
        _aggregate_counts(texts, _count_tokens, "token string"), "token_counts"
    )
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    is_frequent = count >= max(min_count, math.ceil(min_probability * n_tokens))
    rare_df = counts.filter(~is_frequent).select(
        lit(_RARE_TOKEN_ID).alias("key"),
        "token",
        log10(1 + count / PSEUDO_COUNT).alias("lift"),
    )
    tree = SuffixTree(
        rare_df,
        n_tokens,
        n_distinct,
        counts.filter(is_frequent).toArrow().sort_by("token"),
        [],
    )

    frequent_counts = tree.frequent["count"].to_numpy()
    candidates = _CandidateContexts(
        np.arange(len(frequent_counts)),
        frequent_counts,
        np.zeros(len(frequent_counts), np.int64),
    )
    parent_estimates_df = _root_estimates(counts.filter(count >= min_count), tree)
    while len(tree.levels) < max_depth and len(candidates.keys):
        level_counts_df = _with_contexts(
            _count_continuations(texts, tree).filter(count >= min_count), candidates
        )
        continuations = store(
            level_counts_df.join(parent_estimates_df, ["suffix", "token"]),
            "continuations",
        )
        tree, candidates, parent_estimates_df = _add_tree_level(
            tree, candidates, continuations, is_frequent, smoothing
        )
    return tree


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text), returning doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the text's words and end token; ``base_score`` uses the root alone. All
    out-of-vocabulary words map to one unknown token. Null texts are treated as empty, and long texts are not truncated.
    Each input row produces one output row, even with a null or duplicate ID. Other columns are ignored, and empty input
    produces an empty result.
    """
    n_tail_rows = tree.tail.count()
    bloom_filter = build_filter(
        tree.tail.select("key", "token"), n_tail_rows, "token", _tail_hashes
    )
    head_scores_df = _score_without_tail(
        docs.select("doc_id", "text"), tree, bloom_filter
    )
    indexed_df = store(
        head_scores_df.withColumn("row", monotonically_increasing_id()), "tree_scores"
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tail_df = (
        tree.tail.hint("shuffle_hash")
        if n_tail_rows <= n_partitions * MAX_HASHED_ROWS
        else tree.tail
    )
    matched_df = indexed_df.select("row", inline("wanted")).join(
        tail_df, ["key", "token"]
    )
    is_root = col("key") == _RARE_TOKEN_ID
    lift = col("times") * col("lift")
    tail_scores_df = matched_df.groupBy("row").agg(
        F.sum(when(is_root, col("times"))).alias("n_rare"),
        F.sum(when(is_root, lift)).alias("root_lift"),
        F.sum(when(~is_root, lift)).alias("context_lift"),
    )
    base_score = col("base_score") + coalesce("root_lift", lit(0.0))
    return indexed_df.join(tail_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") + coalesce("context_lift", lit(0.0))).alias("score"),
    )


def _score_without_tail(
    texts: DataFrame, tree: SuffixTree, bloom_filter: np.ndarray
) -> DataFrame:
    """Score each text using only the head of the tree, and list its pending tail lookups in ``wanted``."""
    model_bc = texts.sparkSession.sparkContext.broadcast(
        (tree.frequent, list(map(tuple, tree.levels)), bloom_filter)
    )
    total = tree.total

    def score_chunk(slab: pa.Array) -> list:
        frequent = model_bc.value[0]
        levels = list(map(Level._make, model_bc.value[1]))
        tokens = _tokenize(slab)
        vocab_indices = lookup_word_indices(frequent["token"], tokens.values)
        offsets = tokens.offsets
        gains, rare_positions = np.zeros(len(vocab_indices)), np.flatnonzero(
            vocab_indices < 0
        )
        local_ids, low_bits, token_strings = _encode_tokens(
            tokens.values, vocab_indices
        )
        checksums = _token_checksums(token_strings)

        def filter_lookups(
            token_positions: np.ndarray, contexts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            next_ids = local_ids[token_positions]
            maybe_in_tail = might_contain(
                model_bc.value[2],
                _combine_hashes(
                    contexts << 32 | low_bits[next_ids], checksums[next_ids]
                ),
            )
            return (
                token_positions[maybe_in_tail],
                contexts[maybe_in_tail] << 32 | next_ids[maybe_in_tail],
            )

        lookups = [
            filter_lookups(rare_positions, np.zeros(len(rare_positions), np.int64))
        ]
        for depth, (contexts, sequences) in enumerate(
            _traverse_levels(vocab_indices, offsets, levels)
        ):
            level = levels[depth]
            escapes = np.append(level.escapes, 0)[contexts]
            gains += np.where(
                sequences >= 0, np.append(level.gains, 0)[sequences], escapes
            )
            head_misses = np.flatnonzero(
                np.append(level.has_tail, False)[contexts] & (sequences < 0)
            )
            lookups.append(
                filter_lookups(
                    head_misses, contexts[head_misses] + _count_contexts(levels[:depth])
                )
            )
        root_scores = np.log10(
            (np.append(frequent["count"].to_numpy(), 0) + PSEUDO_COUNT) / total
        )[vocab_indices]
        sums = (
            np.add.reduceat(values, offsets[:-1])
            for values in ((vocab_indices >= 0).astype(int), root_scores, gains)
        )
        positions, pairs = map(np.concatenate, zip(*lookups, strict=True))
        return [
            tokens.lengths,
            *sums,
            _count_tail_lookups(tokens, positions, pairs, low_bits, token_strings),
        ]

    score_schema = "n_tokens bigint, n_frequent bigint, base_score double, gain double"
    lookup_schema = "wanted array<struct<key:bigint,token:string,times:int>>"
    return derive_columns(
        texts,
        "text",
        score_chunk,
        f"{score_schema}, {lookup_schema}",
        _SCORING_SLAB_BYTES,
    )


def _tail_hashes(slab: pa.RecordBatch) -> np.ndarray:
    return _combine_hashes(slab["key"].to_numpy(), _token_checksums(slab["token"]))


def _combine_hashes(keys: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return splitmix64_hash(splitmix64_hash(keys) ^ checksums)


def _token_checksums(tokens: pa.Array) -> np.ndarray:
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def _count_contexts(levels: list[Level]) -> int:
    """Count the contexts in the root and ``levels``. Tail context IDs are sequential across levels; the root is 0."""
    return 1 + sum(len(level.escapes) for level in levels)


def _count_tail_lookups(
    tokens: Words,
    positions: np.ndarray,
    pairs: np.ndarray,
    low_bits: np.ndarray,
    token_strings: pa.Array,
) -> pa.Array:
    """Return each text's distinct (context, token) pairs at ``positions``, with their occurrence counts."""
    encoded = pa.array(pairs).dictionary_encode()
    row_pair_keys, counts = np.unique(
        tokens.rows[positions] << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    pairs = encoded.dictionary.to_numpy()[row_pair_keys & 0xFFFFFFFF]
    entries = pa.StructArray.from_arrays(
        [*_unpack_pairs(pairs, low_bits, token_strings), counts],
        ["key", "token", "times"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(row_pair_keys >> 32, minlength=len(tokens.lengths))
        ),
        entries,
    )


def _encode_tokens(
    values: pa.Array, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return a chunk-local ID for each token, plus the low 32 key bits and the ``token`` string for each ID."""
    n_frequent = int(places.max(initial=-1)) + 1
    rare_tokens = values.filter(places < 0).dictionary_encode()
    local_ids = places.copy()
    local_ids[places < 0] = n_frequent + rare_tokens.indices.to_numpy()
    low_bits = np.append(
        np.arange(n_frequent), np.full(len(rare_tokens.dictionary), _RARE_TOKEN_ID)
    )
    return (
        local_ids,
        low_bits,
        pa.concat_arrays(
            [pa.repeat(pa.scalar("", values.type), n_frequent), rare_tokens.dictionary]
        ),
    )


def _unpack_pairs(
    pairs: np.ndarray, low_bits: np.ndarray, token_strings: pa.Array
) -> list:
    """Convert packed ``context << 32 | local_id`` pairs to ``key`` and ``token`` columns."""
    local_ids = pairs & 0xFFFFFFFF
    return [pairs - local_ids + low_bits[local_ids], token_strings.take(local_ids)]


class _CandidateContexts(NamedTuple):
    """Frequent sequences of the current level, to be tested as contexts for the next level."""

    keys: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray  # parent-level index of the sequence without its first token


def _root_estimates(counts: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each token's unigram probability, with the join key used by the first level."""
    frequent_bc = counts.sparkSession.sparkContext.broadcast(tree.frequent)
    total = tree.total

    def estimate_probabilities(slab: pa.RecordBatch) -> list:
        vocab_indices = lookup_word_indices(frequent_bc.value["token"], slab["token"])
        expected = (slab["count"].to_numpy() + PSEUDO_COUNT) / total
        return [
            np.where(vocab_indices < 0, _RARE_TOKEN_ID, vocab_indices),
            pc.if_else(vocab_indices < 0, slab["token"], ""),
            expected,
        ]

    return map_chunks(
        counts,
        "token",
        estimate_probabilities,
        "suffix bigint, token string, expected double",
    )


def _with_contexts(
    continuations: DataFrame, candidates: _CandidateContexts
) -> DataFrame:
    """Add each continuation's ``context``, context count (``seen``) and key without the first token (``suffix``)."""
    candidates_bc = continuations.sparkSession.sparkContext.broadcast(
        (candidates.counts, candidates.suffixes)
    )

    def add_context_columns(slab: pa.RecordBatch) -> list:
        (context_counts, suffixes), keys = candidates_bc.value, slab["key"].to_numpy()
        contexts = keys >> 32
        return [
            *slab.columns,
            contexts,
            context_counts[contexts],
            suffixes[contexts] << 32 | keys & 0xFFFFFFFF,
        ]

    schema = "key bigint, token string, count bigint, context bigint, seen bigint, suffix bigint"
    return map_chunks(continuations, "token", add_context_columns, schema)


def _prune_contexts(
    continuations: DataFrame, is_frequent: Column, smoothing: float, n_tokens: int
) -> DataFrame:
    """Return context, escape and has_tail for contexts that pass the divergence test.

    Tokens without a row in ``continuations`` are pooled into a single escape class.
    """
    count = col("count")
    context_count = col("seen")
    context_stats_df = continuations.groupBy("context", "seen").agg(
        F.count("*").alias("n_estimates"),
        (context_count - F.sum(count)).alias("escaped"),
        greatest(1 - F.sum("expected"), lit(1e-15)).alias("expected_escape"),
        F.sum(count * log(count / (context_count * col("expected")))).alias(
            "divergence"
        ),
        bool_or(~is_frequent).alias("has_tail"),
    )
    escape_count = col("escaped")
    expected_escape = col("expected_escape")
    # Compare the count-weighted Kullback-Leibler divergence with the description length of the context's parameters.
    divergence = col("divergence") + escape_count * log(
        greatest(escape_count, lit(1)) / (context_count * expected_escape)
    )
    return context_stats_df.filter(
        divergence > (col("n_estimates") + 1) * math.log(n_tokens + 1) / 2
    ).select(
        "context",
        (
            (escape_count / expected_escape + smoothing) / (context_count + smoothing)
        ).alias("escape"),
        "has_tail",
    )


def _add_tree_level(
    tree: SuffixTree,
    candidates: _CandidateContexts,
    continuations: DataFrame,
    is_frequent: Column,
    smoothing: float,
) -> tuple[SuffixTree, _CandidateContexts, DataFrame]:
    """Prune and smooth contexts of one length. Return the extended tree, next candidates and probability estimates."""
    retained_df = store(
        _prune_contexts(continuations, is_frequent, smoothing, tree.n_tokens),
        "retained_contexts",
    )
    is_retained = col("escape").isNotNull()
    expected = col("expected")
    factor = when(
        is_retained, (col("count") / expected + smoothing) / (col("seen") + smoothing)
    ).otherwise(1.0)
    joined_df = continuations.join(broadcast_if_small(retained_df), "context", "left")
    tail_df = joined_df.filter(is_retained & ~is_frequent).select(
        col("key") + (_count_contexts(tree.levels) << 32),
        "token",
        log10(factor / col("escape")),
    )
    head = (
        joined_df.filter(is_frequent)
        .select("key", "count", "suffix", log10(factor))
        .toArrow()
        .sort_by("key")
    )
    keys, counts, suffixes, gains = (column.to_numpy() for column in head.columns)

    contexts, escape_factors, tail_flags = (
        column.to_numpy() for column in retained_df.toArrow().columns
    )
    escapes = np.zeros(len(candidates.keys))
    has_tail = np.zeros(len(candidates.keys), bool)
    escapes[contexts], has_tail[contexts] = np.log10(escape_factors), tail_flags
    return (
        tree._replace(
            tail=tree.tail.union(tail_df),
            levels=[*tree.levels, Level(keys, gains, escapes, has_tail)],
        ),
        _CandidateContexts(keys, counts, lookup_sorted(candidates.keys, suffixes)),
        joined_df.select(
            col("key").alias("suffix"), "token", (expected * factor).alias("expected")
        ),
    )


def _aggregate_counts(
    texts: DataFrame, count_func: Callable[[pa.Array], list], key: str
) -> DataFrame:
    partial_counts_df = map_chunks(
        texts,
        "text",
        lambda slab: count_func(slab["text"]),
        f"{key}, count bigint",
        _COUNTING_SLAB_BYTES,
    )
    return partial_counts_df.groupBy(partial_counts_df.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def _count_tokens(texts: pa.Array) -> list:
    words, counts = tokenize_whitespace(texts).values.value_counts().flatten()
    return [
        pa.concat_arrays([words, pa.array([END_TOKEN], words.type)]),
        np.append(counts, len(texts)),
    ]


def _count_continuations(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return key, token and count for every continuation of the next level's candidate contexts."""
    model_bc = texts.sparkSession.sparkContext.broadcast(
        (tree.frequent, [(level.keys,) for level in tree.levels])
    )

    def count_chunk(slab: pa.Array) -> list:
        frequent, levels = model_bc.value
        values, offsets = _tokenize(slab)
        sequences = vocab_indices = lookup_word_indices(frequent["token"], values)
        for _, sequences in _traverse_levels(vocab_indices, offsets, levels):
            pass
        contexts = _preceding_contexts(sequences, offsets)
        local_ids, low_bits, token_strings = _encode_tokens(values, vocab_indices)
        pairs, counts = np.unique(
            (contexts << 32 | local_ids)[contexts >= 0], return_counts=True
        )
        return [*_unpack_pairs(pairs, low_bits, token_strings), counts]

    return _aggregate_counts(texts, count_chunk, "key bigint, token string")


def _tokenize(texts: pa.Array) -> Words:
    """Split each text on whitespace and append the end token."""
    words = tokenize_whitespace(texts)
    order = np.insert(
        np.arange(len(words.values)), words.offsets[1:], len(words.values)
    )
    values = pa.concat_arrays([words.values, pa.array([END_TOKEN], words.values.type)])
    return Words(values.take(order), words.offsets + np.arange(len(words.offsets)))


def _traverse_levels(
    tokens: np.ndarray, offsets: np.ndarray, levels: list[tuple]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, yield the IDs of the context before each token and the sequence ending at it (-1 if rare)."""
    sequences = tokens
    for keys, *_ in levels:
        contexts = _preceding_contexts(sequences, offsets)
        candidate_positions = np.flatnonzero((contexts >= 0) & (sequences >= 0))
        sequences = np.full(len(tokens), -1)
        sequences[candidate_positions] = lookup_word_indices(
            pa.array(keys),
            pa.array(contexts[candidate_positions] << 32 | tokens[candidate_positions]),
        )
        yield contexts, sequences


def _preceding_contexts(sequences: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    contexts = np.roll(sequences, 1)
    contexts[offsets[:-1]] = -1
    return contexts
