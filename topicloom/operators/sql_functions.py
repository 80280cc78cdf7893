"""SQL UDFs for text and vocabulary operations. Spark inlines them, so they need no Python workers or joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions.text import constant_sql, sql_string_literal
from topicloom.operators.terms import TermRule
from topicloom.operators.vocabulary import collect_words


def register_text_functions(spark: SparkSession, rule: TermRule) -> None:
    """Register the SQL functions ``text_tokens(text)`` and ``text_terms(text)``."""
    if rule.tagger is not None or rule.by_spelling or rule.placeholder:
        raise ValueError(
            "only a rule made of a stop list and a lexicon can be stated as a SQL function"
        )
    lowercase_sql = "lower(coalesce(text, '') COLLATE UNICODE) COLLATE UTF8_BINARY"
    _create_sql_function(
        spark,
        "text_tokens(text STRING)",
        f"regexp_extract_all({lowercase_sql}, {sql_string_literal(rule.pattern)}, 0)",
    )
    is_excluded = rule.excluded.holds_sql("token")
    _create_sql_function(
        spark,
        "keep_terms(tokens ARRAY<STRING>)",
        f"filter(tokens, token -> NOT {is_excluded})",
    )
    _create_sql_function(
        spark, "text_terms(text STRING)", "keep_terms(text_tokens(text))"
    )


def register_vocabulary_functions(spark: SparkSession, vocabularies: DataFrame) -> None:
    """Register ``index_words(corpus, indices)``, which maps each index to its term in the corpus, or null if missing.

    ``vocabularies`` has the columns corpus, term and term_index (zero-based).
    """
    valid_entries = (
        vocabularies.select("corpus", "term_index", "term")
        .dropna()
        .filter(col("term_index") >= 0)
    )
    entries = collect_words(valid_entries)
    terms_by_corpus: dict[str, list[str | None]] = {}
    for corpus, index, term in zip(*entries.to_pydict().values(), strict=True):
        corpus_terms = terms_by_corpus.setdefault(corpus, [])
        corpus_terms += [None] * (index + 1 - len(corpus_terms))
        corpus_terms[index] = term
    vocabulary_sql = (
        f"{constant_sql(terms_by_corpus, 'map<string, array<string>>')}[corpus]"
    )
    _create_sql_function(
        spark,
        "index_words(corpus STRING, indices ARRAY<INT>)",
        f"transform(indices, i -> get({vocabulary_sql}, i))",
    )


def _create_sql_function(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS ARRAY<STRING> RETURN {body}"
    )
