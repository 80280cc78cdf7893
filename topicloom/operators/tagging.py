"""Context-aware noun taggers: one trained on Spark from tagged sentences, and an adapter for external taggers."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
)

from topicloom.cluster import broadcast_array
from topicloom.functions.aggregates import aggregate_per_key_value, total
from topicloom.functions.bags import group_into_lists
from topicloom.functions.clues import NUM_FEATURE_BUCKETS, extract_word_features
from topicloom.functions.text import (
    ASCII_TOKEN_PATTERN,
    NOUN_TAG,
    is_noun_tag,
    lower_case,
)
from topicloom.operators.vocabulary import collect_words
from topicloom.sources.tables import write_table

# A sentence ends at whitespace after . ! or ?, or at a blank line. It is tokenized into sequences of Unicode word
# characters, with at most one apostrophe, and individual punctuation marks.
_SENTENCE_BREAK = r"\s(?:(?<=[.!?]\s)\s*|(?<=\n)\s*\n)"
_WORD = r"(?U)\w++(?:['’]\w++)?|\.{3}|\S"
# Additive smoothing: the pseudocount per feature, divided between nouns and non-nouns according to the class priors.
_SMOOTHING = 0.2

TagSentences = Callable[[list[list[str]]], Sequence[Sequence[str]]]


def tokenize_sentences(text_col: str = "text") -> Column:
    """Split text into an array of sentences, each an array of words and punctuation marks in their original form."""
    sentences = split(coalesce(text_col, lit("")), _SENTENCE_BREAK)
    return F.filter(
        transform(
            sentences, lambda sentence: regexp_extract_all(sentence, lit(_WORD), 0)
        ),
        _has_words,
    )


@dataclass(frozen=True)
class ExternalTagger:
    """Adapter for a pre-trained part-of-speech tagger from another library.

    ``load`` runs on the executors, once per task, and returns a function that maps a list of sentences (lists of words)
    to their Penn Treebank tags. That function is called once per batch of documents, not once per document.
    """

    load: Callable[[], TagSentences]

    def identity(self) -> str:
        return f"{self.load.__module__}:{getattr(self.load, '__qualname__', '')}"

    def nouns(self, documents: DataFrame) -> DataFrame:
        load = self.load

        @arrow_udf("array<string>")
        def extract_nouns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tag_sentences = load()
            for batch in batches:
                texts = batch.to_pylist()
                tags = iter(
                    tag_sentences([sentence for text in texts for sentence in text])
                )
                nouns = [
                    [
                        word
                        for words in text
                        for word, tag in zip(words, next(tags), strict=True)
                        if NOUN_TAG in tag
                    ]
                    for text in texts
                ]
                yield pa.array(nouns, pa.list_(pa.string()))

        return documents.withColumn("nouns", extract_nouns(tokenize_sentences()))


@dataclass(frozen=True, eq=False)
class LearnedTagger:
    """A naive Bayes classifier using each word's form, suffix, lexicon tag and neighbours as features.

    Training takes one pass and one aggregation; ``counts`` holds the noun and non-noun counts per hashed feature.
    Tagging processes each row independently, so it needs no shuffle and supports streaming.
    """

    counts: pa.Table
    lexicon: pa.Table

    @classmethod
    def train(
        cls, tagged_sentences: DataFrame, word_tags: DataFrame
    ) -> "LearnedTagger":
        """Train a tagger on sentences with aligned ``words`` and ``tags`` arrays."""
        lexicon = collect_words(word_tags.select("word", "tag"))
        lexicon_bc = broadcast_array(tagged_sentences.sparkSession, lexicon)

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            noun_counts, other_counts = np.zeros((2, NUM_FEATURE_BUCKETS), np.int64)
            for batch in batches:
                buckets = extract_word_features(batch["words"], lexicon_bc.value)
                is_noun = np.asarray(
                    pc.match_substring(batch["tags"].flatten(), NOUN_TAG)
                )
                np.add.at(noun_counts, buckets[:, is_noun].ravel(), 1)
                np.add.at(other_counts, buckets[:, ~is_noun].ravel(), 1)
            nonzero = np.flatnonzero(noun_counts + other_counts)
            yield pa.record_batch(
                {
                    "slot": nonzero,
                    "nouns": noun_counts[nonzero],
                    "others": other_counts[nonzero],
                }
            )

        partial_counts = tagged_sentences.select("words", "tags").mapInArrow(
            count_features, "slot bigint, nouns bigint, others bigint"
        )
        counts = partial_counts.groupBy("slot").agg(
            F.sum("nouns").alias("nouns"), F.sum("others").alias("others")
        )
        return cls(counts.toArrow(), lexicon)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedTagger":
        return cls(
            *(
                collect_words(spark.read.parquet(f"{path}/{name}"))
                for name in ("counts", "lexicon")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(spark.createDataFrame(self.counts), path, "counts")
        write_table(spark.createDataFrame(self.lexicon), path, "lexicon")

    def identity(self) -> str:
        content = (
            self.counts.sort_by("slot").to_pydict(),
            self.lexicon.sort_by("word").to_pydict(),
        )
        return hashlib.sha256(repr(content).encode()).hexdigest()

    def tag(self, sentences: DataFrame) -> DataFrame:
        """Explode ``words`` into rows of ``position``, ``word`` and ``is_noun``, preserving the other columns."""
        classify = self._classifier(sentences.sparkSession)

        @arrow_udf("array<boolean>")
        def flag_nouns(batch: pa.Array) -> pa.Array:
            return group_into_lists(
                pa.array(classify(batch)),
                pc.list_parent_indices(batch).to_numpy(),
                len(batch),
            )

        labelled = arrays_zip(
            col("words").alias("word"), flag_nouns("words").alias("is_noun")
        )
        passthrough_cols = sentences.drop("words").columns
        words = sentences.select(
            *passthrough_cols, posexplode_outer(labelled).alias("position", "labelled")
        )
        return words.filter(col("position").isNotNull()).select(
            *passthrough_cols, "position", "labelled.*"
        )

    def nouns(self, documents: DataFrame) -> DataFrame:
        classify = self._classifier(documents.sparkSession)

        @arrow_udf("array<string>")
        def extract_nouns(texts: pa.Array) -> pa.Array:
            batch = texts.flatten()
            is_noun = classify(batch)
            doc_indices = (
                pc.list_parent_indices(texts)
                .take(pc.list_parent_indices(batch))
                .to_numpy()
            )
            return group_into_lists(
                batch.flatten().filter(is_noun), doc_indices[is_noun], len(texts)
            )

        return documents.withColumn("nouns", extract_nouns(tokenize_sentences()))

    def judge_tokens(self, documents: DataFrame) -> DataFrame:
        """Add an ``is_noun`` array aligned with the text's ``tokens``. Each token inherits its source word's label."""
        classify = self._classifier(documents.sparkSession)
        token_regex = re.compile(ASCII_TOKEN_PATTERN, re.ASCII)

        @arrow_udf("array<boolean>")
        def flag_noun_tokens(texts: pa.Array) -> pa.Array:
            batch = texts.flatten()
            words = batch.flatten().dictionary_encode()
            n_tokens = np.array(
                [
                    len(token_regex.findall(word.lower()))
                    for word in words.dictionary.to_pylist()
                ],
                int,
            )
            doc_indices = (
                pc.list_parent_indices(texts)
                .take(pc.list_parent_indices(batch))
                .to_numpy()
            )
            repeats = n_tokens[words.indices.to_numpy()]
            return group_into_lists(
                pa.array(classify(batch).repeat(repeats)),
                doc_indices.repeat(repeats),
                len(texts),
            )

        return documents.withColumn("is_noun", flag_noun_tokens(tokenize_sentences()))

    def _classifier(self, spark: SparkSession) -> Callable[[pa.ListArray], np.ndarray]:
        """Build an executor-side function that predicts whether each word in a batch of sentences is a noun."""
        buckets, noun_counts, other_counts = (
            self.counts[name].to_numpy() for name in ("slot", "nouns", "others")
        )
        noun_prior = (noun_counts.sum() + 1) / (
            noun_counts.sum() + other_counts.sum() + 2
        )
        prior_log_odds = np.log(noun_prior / (1 - noun_prior))
        log_odds = np.log(
            (noun_counts + _SMOOTHING * noun_prior)
            / (other_counts + _SMOOTHING * (1 - noun_prior))
        )
        weights = np.zeros(NUM_FEATURE_BUCKETS, np.float32)
        weights[buckets] = log_odds - prior_log_odds
        weights_bc = broadcast_array(spark, weights)
        lexicon_bc = broadcast_array(spark, self.lexicon)
        return (
            lambda batch: prior_log_odds
            + weights_bc.value[extract_word_features(batch, lexicon_bc.value)].sum(
                axis=0
            )
            > 0
        )


def evaluate_lexicon_rule(
    tagged_sentences: DataFrame, stop_words: DataFrame, word_tags: DataFrame
) -> DataFrame:
    """Compute the lexicon rule's confusion matrix, precision and recall against ground-truth tags.

    Metrics are reported for in-lexicon (``listed``), out-of-lexicon (``unlisted``) and all words. Only candidate terms
    are evaluated: words that fully match the token pattern and are not stop words.
    """
    occurrences = tagged_sentences.filter(col("tags").isNotNull()).select(
        inline(arrays_zip("words", "tags"))
    )
    word_counts = (
        occurrences.groupBy(
            lower_case("words").alias("word"), is_noun_tag("tags").alias("noun")
        )
        .count()
        .filter(col("word").rlike(rf"\A{ASCII_TOKEN_PATTERN}\z"))
        .join(stop_words, "word", "left_anti")
        .join(word_tags, "word", "left")
    )
    label = col("noun")
    in_lexicon = col("tag").isNotNull()
    pred = ~in_lexicon | is_noun_tag("tag")
    outcomes = {
        "true_pos": pred & label,
        "false_pos": pred & ~label,
        "false_neg": ~pred & label,
        "true_neg": ~pred & ~label,
    }
    scopes = {"listed": in_lexicon, "unlisted": ~in_lexicon, "all": lit(True)}

    def build_metrics(scope: str) -> dict[str, Column]:
        return {
            name: total("count", scopes[scope] & cond)
            for name, cond in outcomes.items()
        }

    confusion_counts = aggregate_per_key_value(
        word_counts, "scope", scopes, build_metrics
    )
    true_pos = col("true_pos")
    return confusion_counts.withColumns(
        {
            "noun_precision": try_divide(true_pos, true_pos + col("false_pos")),
            "noun_recall": try_divide(true_pos, true_pos + col("false_neg")),
        }
    )


def _has_words(sentence: Column) -> Column:
    return size(sentence) > 0
