"""Term extraction: tokenize text, remove stop words and keep nouns."""

import hashlib
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, expr, lit, size, when

from topicloom.functions.spelling import looks_like_noun
from topicloom.functions.text import (
    ASCII_TOKEN_PATTERN,
    constant_sql,
    is_noun_tag,
    tokens,
)
from topicloom.operators.vocabulary import collect_words
from topicloom.sources.tables import read_table

# The term assigned to documents without tokens in placeholder mode.
PLACEHOLDER = "na"
_WORDS_PER_BUCKET = 4


class WordList:
    """A lookup table with a ``word`` column, used to filter token arrays without a shuffle in batch or streaming jobs.

    The words are collected to the driver, subject to a size check, and embedded as a constant hash table that Spark
    broadcasts with the query plan.
    """

    def __init__(self, words: DataFrame) -> None:
        self.table = words.select("word").dropna()

    def holds_sql(self, word_expr: str) -> str:
        """Return a SQL predicate that checks in constant time whether ``word_expr`` is in the list."""
        buckets, n_buckets = self._hash_table
        return f"array_contains({buckets}[pmod(hash({word_expr}), {n_buckets})], {word_expr})"

    def remove(
        self, documents: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Set ``output_col`` to the tokens of ``input_col`` not in the list, preserving order and duplicates."""
        return documents.withColumn(
            output_col,
            expr(f"filter(`{input_col}`, token -> NOT {self.holds_sql('token')})"),
        )

    def keep(self, documents: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the tokens of ``input_col`` found in the list, preserving order and duplicates."""
        return documents.withColumn(
            output_col,
            expr(f"filter(`{input_col}`, token -> {self.holds_sql('token')})"),
        )

    @cached_property
    def _hash_table(self) -> tuple[str, int]:
        hashed_words = collect_words(
            self.table.select("word", F.hash("word").alias("hash")).coalesce(1)
        )
        entries = sorted(set(zip(*hashed_words.to_pydict().values(), strict=True)))
        buckets = [[] for _ in range(len(entries) // _WORDS_PER_BUCKET + 1)]
        for word, word_hash in entries:
            buckets[word_hash % len(buckets)].append(word)
        return constant_sql(buckets, "array<array<string>>"), len(buckets)


class NounTagger(Protocol):
    def nouns(self, documents: DataFrame) -> DataFrame:
        """Add ``nouns``: the words of ``text`` tagged as nouns in context, in their original form and order."""

    def identity(self) -> str:
        """Return an identifier that differs between taggers whose predictions may differ."""


@dataclass(frozen=True, eq=False)
class TermRule:
    """Defines which tokens of a text are kept as terms.

    Nouns are selected by ``tagger`` if set, otherwise by the ``word_tags`` lexicon (word, tag), which keeps unknown
    words, or by spelling heuristics (``by_spelling``). If none is set, no noun filter is applied. With ``placeholder``,
    a document containing only stop words gets the single term ``na``. This is disabled by default because it makes all
    such documents look identical to the model.
    """

    stop_words: DataFrame
    word_tags: DataFrame | None = None
    tagger: NounTagger | None = None
    pattern: str = ASCII_TOKEN_PATTERN
    placeholder: bool = False
    by_spelling: bool = False

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, nouns_only: bool = True
    ) -> "TermRule":
        word_tags = read_table(spark, data_dir, "word_tags") if nouns_only else None
        return cls(read_table(spark, data_dir, "stop_words"), word_tags)

    @cached_property
    def stop_list(self) -> WordList:
        return WordList(self.stop_words)

    @cached_property
    def excluded(self) -> WordList:
        """The words to filter out: stop words and, unless a tagger is set, the lexicon's non-nouns."""
        if self.word_tags is None or self.tagger is not None:
            return self.stop_list
        return WordList(
            self.stop_words.select("word").union(
                self.word_tags.filter(~is_noun_tag("tag")).select("word")
            )
        )

    def digest(self) -> str:
        """Return a deterministic hash of the rule's excluded words, tagger and options."""
        tagger_id = self.tagger.identity() if self.tagger is not None else None
        parts = (
            self.excluded.holds_sql("token"),
            tagger_id,
            self.pattern,
            self.placeholder,
            self.by_spelling,
        )
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    def terms(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``terms``, preserving order and duplicates."""
        if self.placeholder:
            filled_terms = when(size("terms") > 0, col("terms")).otherwise(
                _placeholder()
            )
            return (
                self.stages(documents)
                .withColumn("terms", filled_terms)
                .drop("text", "tokens", "kept")
            )
        return self._with_terms(documents, tokens("text", self.pattern)).drop("text")

    def stages(self, documents: DataFrame) -> DataFrame:
        """Add a column per preprocessing stage: ``tokens``, ``kept`` (after stop word removal) and ``terms``."""
        tokenized = documents.withColumn("tokens", tokens("text", self.pattern))
        return self._with_terms(
            self.stop_list.remove(tokenized, "tokens", "kept"), col("kept")
        )

    def _with_terms(self, documents: DataFrame, candidates: Column) -> DataFrame:
        if self.tagger is not None:
            documents = self.tagger.nouns(documents)
            candidates = tokens(array_join("nouns", " "), self.pattern)
        filtered = self.excluded.remove(
            documents.withColumn("terms", candidates).drop("nouns"), "terms", "terms"
        )
        return (
            filtered.withColumn("terms", F.filter("terms", looks_like_noun))
            if self.by_spelling
            else filtered
        )


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop words for ``language``."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords(language)],
        "word string",
    )


def with_empty_reason(staged_documents: DataFrame) -> DataFrame:
    """Add ``reason`` and ``placeholder`` to the output of ``TermRule.stages``, set only for documents with no terms."""
    reason = (
        when(col("text").isNull(), "null_text")
        .when(size("tokens") == 0, "no_tokens")
        .when(size("kept") == 0, "only_stop_words")
        .otherwise("no_nouns")
    )
    is_empty = size("terms") == 0
    return staged_documents.withColumns(
        {
            "reason": when(is_empty, reason),
            "placeholder": when(is_empty, _placeholder()),
        }
    )


def _placeholder() -> Column:
    return when(size("kept") == 0, array(lit(PLACEHOLDER))).otherwise(array())
