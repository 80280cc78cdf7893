"""Tests for tokenization, word lists and ``TermRule``."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

from tests import by_hand
from tests.awkward_rows import TEXTS
from tests.tables import assert_rows_equal, read_rows
from topicloom.functions.text import UNICODE_TOKEN_PATTERN, tokens
from topicloom.operators.sql_functions import (
    register_text_functions,
    register_vocabulary_functions,
)
from topicloom.operators.terms import TermRule, WordList, default_stop_words
from topicloom.plans import text_preparation
from topicloom.sources.tables import records_to_df, read_table


def make_text_df(spark, texts):
    return records_to_df(spark, ({"text": text} for text in texts), "text string")


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("abIZ09_ '-\nÉéİıßЖ東٣½😀\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}"),
        min_size=100,
    )
)
def test_tokenization_matches_python_regex(spark, texts):
    rows = (
        make_text_df(spark, texts)
        .select(tokens(), tokens(pattern=UNICODE_TOKEN_PATTERN))
        .collect()
    )
    assert rows == [
        (by_hand.tokens(text), regex.findall(r"[\p{L}\p{N}_]{4,}", text.lower()))
        for text in texts
    ]


def test_lowercasing_ignores_locale_and_handles_final_sigma(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        actual = (
            make_text_df(spark, ["FISH CAFÉ ΟΔΟΣ"])
            .select(tokens(pattern=UNICODE_TOKEN_PATTERN))
            .first()[0]
        )
    finally:
        locale_class.setDefault(original_locale)
    assert actual == ["fish", "café", "οδος"]


def test_default_rule_matches_mllib_tokenizer_and_stop_words_remover(spark, data_dir):
    reviews = read_table(spark, data_dir, "reviews").select("text").fillna("")
    tokenized = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\W", minTokenLength=4
    ).transform(reviews)
    filtered = StopWordsRemover(inputCol="words", outputCol="filtered").transform(
        tokenized
    )
    assert (
        TermRule(default_stop_words(spark))
        .terms(filtered)
        .filter("terms != filtered")
        .isEmpty()
    )


def test_large_lexicon_filters_without_join_or_explode(spark, large_lexicon):
    nouns = text_preparation.keep_nouns(spark, large_lexicon).select(
        "review_id", "nouns"
    )
    assert_rows_equal(
        nouns,
        [
            (review["review_id"], review["terms"])
            for review in by_hand.load_reviews(large_lexicon)
        ],
    )
    assert not regex.search(
        "Join|Generate|hashpartitioning|ExistingRDD",
        nouns._jdf.queryExecution().simpleString(),
    )


@pytest.mark.parametrize(
    "listed",
    [[], ["it's", "back\\slash", "') OR true --", "${env:HOME}", "line\nbreak", None]],
)
def test_word_list_matches_special_characters_literally(spark, listed):
    word_list = WordList(
        records_to_df(spark, ({"word": word} for word in listed), "word string")
    )
    non_null_words = [word for word in listed if word]
    documents = records_to_df(
        spark, [{"tokens": ["plain", *non_null_words, "plain"]}], "tokens array<string>"
    )
    assert word_list.remove(documents, "tokens", "left").first().left == [
        "plain",
        "plain",
    ]
    assert word_list.keep(documents, "tokens", "left").first().left == non_null_words


def test_placeholder_is_used_only_when_empty_after_stop_word_removal(spark, tiny):
    rule = TermRule(
        read_table(spark, tiny, "stop_words"),
        read_table(spark, tiny, "word_tags"),
        placeholder=True,
    )
    rows = rule.terms(
        make_text_df(spark, [None, "a b", "They were", "sloppy", "sloppy kitten"])
    ).collect()
    assert [row.terms for row in rows] == [["na"], ["na"], ["na"], [], ["kitten"]]


def test_sql_text_functions_match_term_rule(spark, tiny):
    rule = TermRule.from_tables(spark, tiny)
    register_text_functions(spark, rule)
    stages_df = rule.stages(make_text_df(spark, TEXTS))
    assert stages_df.filter(
        "text_tokens(text) = tokens AND text_terms(text) = terms"
    ).count() == len(TEXTS)


def test_sql_index_lookup_supports_full_size_vocabulary(spark):
    vocabulary = spark.range(262_144).selectExpr(
        "'big' AS corpus", "int(id) AS term_index", "'w' || id AS term"
    )
    register_vocabulary_functions(spark, vocabulary)
    words = spark.sql(
        "SELECT index_words('big', array(262143, -1, 0, 262144)), index_words('other', array(0))"
    ).first()
    assert tuple(words) == (["w262143", None, "w0", None], [None])


def test_spelling_heuristic_keeps_most_nouns_and_drops_many_non_nouns(
    spark, data_dir, small
):
    lexicon_is_noun = {
        row["word"]: "NN" in row["tag"] for row in read_rows(data_dir, "word_tags")
    }
    tokens_by_review = {
        review["review_id"]: review["kept"] for review in by_hand.load_reviews(data_dir)
    }
    rows = text_preparation.default_noun_filter(spark, data_dir).collect()
    nouns = {noun for row in rows for noun in row.nouns}
    assert len(rows) == len(read_rows(data_dir, "reviews"))
    for row in rows:
        review_tokens = tokens_by_review[row.review_id]
        assert (row.tokens, row.nouns) == (
            len(review_tokens),
            [token for token in review_tokens if token in nouns],
        )
        assert row.lost_nouns == sum(
            lexicon_is_noun.get(token) is True and token not in nouns
            for token in review_tokens
        )
        assert row.kept_others == sum(
            lexicon_is_noun.get(token) is False for token in row.nouns
        )
    if data_dir == small:
        lexicon_labels = [
            lexicon_is_noun.get(token)
            for row in rows
            for token in tokens_by_review[row.review_id]
        ]
        assert sum(row.lost_nouns for row in rows) <= 0.10 * lexicon_labels.count(True)
        assert sum(row.kept_others for row in rows) <= 0.55 * lexicon_labels.count(
            False
        )


def test_writes_usable_corpus_and_train_test_partitions(spark, awkward, tmp_path):
    reviews = by_hand.load_reviews(awkward)
    text_preparation.handle_empty_documents(spark, awkward, str(tmp_path))
    usable_df = spark.read.parquet(f"{tmp_path}/corpus/usable=true").select(
        "review_id", "terms"
    )
    assert_rows_equal(
        usable_df,
        [
            (review["review_id"], review["terms"])
            for review in reviews
            if review["terms"]
        ],
    )
    text_preparation.train_test_split(spark, awkward, str(tmp_path))
    for split in ("train", "test"):
        split_df = spark.read.parquet(f"{tmp_path}/reviews/split={split}").select(
            "review_id", "text"
        )
        assert_rows_equal(
            split_df,
            [
                (review["review_id"], review["text"])
                for review in reviews
                if review["split"] == split
            ],
        )
