"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

The lexicon is learned from labelled documents, so it works in any language. Levenshtein automata match its terms even
when they are misspelled or obfuscated. A context window classifies each match as quoted or reported speech, addressed
to the reader, or plain, and logistic regression weights the three types. Scoring uses only the text, with no shuffle.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    least,
    length,
    lit,
    log1p,
    transform,
    xxhash64,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.fuzzy_lexicon import MAX_EDITS, MAX_TERM_LETTERS, match_words
from topicloom.llm.slabs import derive_columns, map_chunks, concat_ranges, sorted_unique
from topicloom.llm.tables import store
from topicloom.llm.words import Words, lookup_word_indices, tokenize_whitespace

# A lexicon term must occur in at least this many toxic documents, with at least this precision (toxic / total).
MIN_TOXIC_DOCS = 3
MIN_PRECISION = 0.8
# Minimum term lengths for edit distances 1 and 2, and the weight of a match at each edit distance.
EDIT_LENGTHS = (5, 9)
EDIT_WEIGHTS = (1.0, 0.8, 0.5)
WINDOW_WORDS = 12
CUE_WORDS = 4
PLAIN, ADDRESSED, QUOTED = range(3)
# Priors for the intercept and the three context weights: a single plain match classifies a document as toxic.
PRIOR_WEIGHTS = (-3.0, 6.0, 8.0, 0.5)

# Cue words for reported speech and second-person address in English, German, French and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote writes called calling quote quoted quotes word words term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself dich dir dein deine bist tu toi vous tú eres usted".split()
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_OPENING_QUOTE = re.compile(r"""(?:^|[\s(:])["'„‚“‘«»](?=\S)|«""")
_CLOSING_QUOTE = re.compile(r"""(?<=\S)["'“”’»«](?!\w)|»(?!\w)""")
_LETTERS = re.compile(r"[^\W\d_]+")
_CHUNK_BYTES = 8 << 20


class ToxicityModel(NamedTuple):
    terms: list[str]
    budgets: list[int]  # Maximum edit distance for each term.
    innocent: list[
        str
    ]  # Allowlist of benign words that would otherwise fuzzy-match a term.
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def of_terms(cls, terms: list[str], innocent: list[str] = ()) -> "ToxicityModel":
        """Build an untrained model from a list of lowercase terms."""
        return cls(
            list(terms),
            [sum(len(term) >= cutoff for cutoff in EDIT_LENGTHS) for term in terms],
            list(innocent),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 5000,
    max_allowlist: int = 200_000,
) -> ToxicityModel:
    """Train a model on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled, by hash of doc_id. Null labels and ids are ignored; conflicting labels
    resolve to toxic. With no labels the lexicon is empty and no document is predicted toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(store(sample, "labels")), "doc_id")
        .drop("doc_id")
    )

    frequencies = store(_document_frequencies(examples), "word_frequencies")
    model = ToxicityModel.of_terms(_learn_terms(examples, frequencies, max_terms))
    model = _calibrate_edit_distances(model, frequencies, max_allowlist)
    rounded = transform("evidence", lambda value: F.round(value, 2)).alias("evidence")
    groups = (
        _with_evidence(examples, model)
        .groupBy(rounded, "toxic")
        .count()
        .orderBy("evidence", "toxic")
        .collect()
    )
    return model._replace(weights=_fit_weights(groups))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``evidence`` (plain, addressed, quoted), matched ``terms``, ``score`` and ``predicted``.

    Scores range from 0 to 1, and 0.5 or higher is predicted toxic. Null or empty text is scored as having no matches,
    and long text is not truncated. Each input row, including duplicates, produces one output row, so empty input gives
    an empty result. Other columns pass through unless their names collide with an output column.
    """
    intercept, *weights = model.weights
    logit = sum(
        (weight * log1p(col("evidence")[i]) for i, weight in enumerate(weights)),
        lit(intercept),
    )
    scored = _with_evidence(docs, model).withColumn("score", 1 / (1 + exp(-logit)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def classify_context(before: list[str], token: str, after: list[str]) -> int:
    """Classify a matched token as PLAIN, ADDRESSED or QUOTED based on the surrounding tokens."""
    letter_match = _LETTERS.search(token)
    split_at = letter_match.end() if letter_match else 0
    left = " ".join([*before, token[:split_at]])
    right = " ".join([token[max(split_at - 1, 0) :], *after])
    quote_starts = [match.end() for match in _OPENING_QUOTE.finditer(left)]
    if (
        quote_starts
        and not _CLOSING_QUOTE.search(left, quote_starts[-1])
        and _CLOSING_QUOTE.search(right)
    ):
        return QUOTED
    # Only consider cues in the same sentence.
    preceding_words = _LETTERS.findall(
        re.split(r"[.!?](?:\s|$)", " ".join(before[-CUE_WORDS:]))[-1]
    )
    if REPORTING_CUES.intersection(preceding_words):
        return QUOTED
    return ADDRESSED if SECOND_PERSON_CUES.intersection(preceding_words) else PLAIN


class _TokenizedTexts(NamedTuple):
    """Whitespace-delimited tokens and their normalized words. Each token yields zero or more words."""

    tokens: Words
    vocabulary: pa.Array
    words: np.ndarray  # Indices into the vocabulary.
    token_of_word: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    tokens = tokenize_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    # Leading and trailing symbols are punctuation; symbols inside a word may be leetspeak.
    trimmed = pc.utf8_trim(encoded.dictionary, ".,!?*$@")
    is_alpha = pc.utf8_is_alpha(trimmed)
    non_alpha = pc.replace_substring_regex(
        trimmed.filter(pc.invert(is_alpha)), r"[!*$@]*[^\pL\pM\pN!*$@]+[!*$@]*", " "
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        non_alpha = pc.if_else(
            pc.utf8_is_digit(non_alpha),
            non_alpha,
            pc.replace_substring(non_alpha, symbol, letter),
        )
    subtokens = tokenize_whitespace(
        pc.utf8_lower(pc.replace_with_mask(trimmed, pc.invert(is_alpha), non_alpha))
    )
    words = subtokens.values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    n_subtokens = subtokens.lengths[token_ids]
    word_ids = words.indices.to_numpy()[
        concat_ranges(subtokens.offsets[token_ids], n_subtokens)
    ]
    return _TokenizedTexts(
        tokens,
        words.dictionary,
        word_ids,
        np.repeat(np.arange(len(token_ids)), n_subtokens),
    )


def _distinct_words_per_text(
    tokenized: _TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, word id) pairs as two parallel arrays."""
    pairs = sorted_unique(
        tokenized.tokens.rows[tokenized.token_of_word] << 32 | tokenized.words
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each word."""

    def count_words(chunk: pa.RecordBatch) -> list:
        tokenized = _tokenize(chunk["text"])
        rows, word_ids = _distinct_words_per_text(tokenized)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        counts = (
            np.bincount(word_ids[mask], minlength=len(tokenized.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        return [tokenized.vocabulary, *counts]

    partial_counts = map_chunks(
        examples,
        "text",
        count_words,
        "word string, toxic bigint, clean bigint",
        _CHUNK_BYTES,
    )
    matchable = partial_counts.filter(length("word") <= MAX_TERM_LETTERS)
    return matchable.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _is_toxic_indicator(toxic_count: Column, min_docs: int) -> Column:
    return (toxic_count >= min_docs) & (
        toxic_count >= MIN_PRECISION * (toxic_count + col("clean"))
    )


def _learn_terms(
    examples: DataFrame, frequencies: DataFrame, max_terms: int
) -> list[str]:
    """Return the words that distinguish toxic from clean documents, most predictive first.

    Many words look predictive only because they co-occur with a real toxic term, by chance or in duplicate documents.
    Each toxic document is therefore attributed to its top-ranked candidate. A candidate is kept only if it remains
    predictive after excluding the documents attributed to its most frequent higher-ranked co-occurring term.
    """
    min_docs = _min_significant_doc_count(frequencies)
    rank_order = (col("toxic") / (col("clean") + 1)).desc(), "word"
    indicators = frequencies.filter(
        _is_toxic_indicator(col("toxic"), min_docs)
    ).orderBy(*rank_order)
    candidates = indicators.limit(20 * max_terms).toArrow()["word"].combine_chunks()
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates)

    def find_cooccurrences(chunk: pa.RecordBatch) -> list:
        tokenized = _tokenize(chunk["text"])
        rows, word_ids = _distinct_words_per_text(tokenized)
        ranks = lookup_word_indices(candidates_bc.value, tokenized.vocabulary)[word_ids]
        rows, ranks = rows[ranks >= 0], ranks[ranks >= 0]
        best_ranks = np.full(len(chunk), len(candidates_bc.value))
        np.minimum.at(best_ranks, rows, ranks)
        is_outranked = ranks > best_ranks[rows]
        return [
            candidates_bc.value.take(ranks[is_outranked]),
            best_ranks[rows][is_outranked],
        ]

    pairs = map_chunks(
        examples.filter("toxic"),
        "text",
        find_cooccurrences,
        "word string, companion bigint",
        _CHUNK_BYTES,
    )
    explained = (
        pairs.groupBy("word", "companion")
        .count()
        .groupBy("word")
        .agg(F.max("count").alias("explained"))
    )
    candidate_stats = (
        indicators.limit(len(candidates))
        .join(explained, "word", "left")
        .fillna(0, "explained")
    )
    selected = candidate_stats.filter(
        _is_toxic_indicator(col("toxic") - col("explained"), (min_docs + 1) // 2)
    )
    return [
        row.word for row in selected.orderBy(*rank_order).limit(max_terms).collect()
    ]


def _min_significant_doc_count(frequencies: DataFrame) -> int:
    """Return the minimum document frequency at which most toxic-only words are not due to chance.

    Among a million rare words, thousands occur in three toxic documents and no clean ones. Words that occur in a single
    document estimate the toxic base rate, which gives the expected number of false positives at each frequency.
    """
    n_docs = least(col("toxic") + col("clean"), lit(64)).alias("n_docs")
    aggregations = count("*").alias("words"), count_if(col("clean") == 0).alias("pure")
    rows = frequencies.groupBy(n_docs).agg(*aggregations).collect()
    base_rate = next((row.pure / row.words for row in rows if row.n_docs == 1), 0.0)
    lower_bounds = (
        row.n_docs + 1
        for row in rows
        if row.words * base_rate**row.n_docs > (row.pure + 1) / 10
    )
    return max([MIN_TOXIC_DOCS, *lower_bounds])


def _calibrate_edit_distances(
    model: ToxicityModel, frequencies: DataFrame, max_allowlist: int
) -> ToxicityModel:
    """Allowlist fuzzy matches common in clean documents, and lower edit limits where the rest are mostly clean too."""

    def match_terms(words: pa.Array) -> list:
        return [words, *match_words(words, model.terms, model.budgets)]

    matched = derive_columns(
        frequencies, "word", match_terms, "word string, term int, edits int", 1 << 20
    )
    fuzzy_matches = store(
        matched.filter(col("edits").between(1, MAX_EDITS)), "near_misses"
    )
    is_benign = (col("clean") > 1) & (col("clean") > col("toxic"))
    allowlist = (
        fuzzy_matches.filter(is_benign)
        .orderBy(desc("clean"), "word")
        .limit(max_allowlist)
        .collect()
    )
    net_clean = F.sum(col("clean") - col("toxic")).alias("clean")
    net_counts = (
        fuzzy_matches.filter(~is_benign).groupBy("term", "edits").agg(net_clean)
    )
    max_edits = list(model.budgets)
    for term, edits, _ in net_counts.filter(col("clean") > 0).collect():
        max_edits[term] = min(max_edits[term], edits - 1)
    return model._replace(budgets=max_edits, innocent=[row.word for row in allowlist])


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    lexicon = model.terms, model.budgets, pa.array(model.innocent, pa.string())
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute_evidence(texts: pa.Array) -> list:
        terms, max_edits, allowlist = lexicon_bc.value
        tokenized = _tokenize(texts)
        matches = match_words(tokenized.vocabulary, terms, max_edits)
        is_match = (matches.terms >= 0) & (
            lookup_word_indices(allowlist, tokenized.vocabulary) < 0
        )
        hits = np.flatnonzero(is_match[tokenized.words])
        positions = tokenized.token_of_word[hits]
        offsets = tokenized.tokens.offsets
        evidence = np.zeros((len(texts), 3))
        matched_terms = [set() for _ in range(len(texts))]
        rows = offsets.searchsorted(positions, "right") - 1
        for word_id, position, row in zip(
            tokenized.words[hits], positions, rows, strict=True
        ):
            start = max(position - WINDOW_WORDS, offsets[row])
            end = min(position + WINDOW_WORDS + 1, offsets[row + 1])
            window = tokenized.tokens.values[start:end].to_pylist()
            hit_index = position - start
            context_type = classify_context(
                window[:hit_index], window[hit_index], window[hit_index + 1 :]
            )
            evidence[row, context_type] += EDIT_WEIGHTS[matches.edits[word_id]]
            matched_terms[row].add(terms[matches.terms[word_id]])
        return [evidence.tolist(), [sorted(row_terms) for row_terms in matched_terms]]

    return derive_columns(
        docs,
        "text",
        compute_evidence,
        "evidence array<double>, terms array<string>",
        _CHUNK_BYTES,
    )


def _fit_weights(groups: list) -> tuple[float, ...]:
    """Fit logistic regression to (evidence, toxic, count) rows by Newton's method, with unit-variance normal priors."""
    prior = np.array(PRIOR_WEIGHTS)
    features = np.array(
        [[1, *np.log1p(evidence)] for evidence, _, _ in groups]
    ).reshape(-1, len(prior))
    labels, counts = np.array([group[1:] for group in groups], float).reshape(-1, 2).T
    weights = prior.copy()
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - labels)) + weights - prior
        )
        weights -= step / max(1, 2 * np.abs(step).max())
    return tuple(weights.tolist())
