"""Tests for the context-aware noun taggers."""

import re
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from tests import by_hand
from tests.awkward_rows import REVIEWS
from tests.tables import assert_rows_equal, read_rows
from topicloom.operators.tagging import ExternalTagger, LearnedTagger
from topicloom.operators.terms import TermRule, default_stop_words
from topicloom.plans.text_preparation import tag_review_nouns, train_noun_tagger
from topicloom.sources.tables import records_to_df, read_table


@pytest.fixture(scope="module")
def tagger_path(spark, small, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("tagger")
    train_noun_tagger(spark, small, str(output_dir))
    return f"{output_dir}/tagger"


def test_tags_every_word_outside_training_set(spark, data_dir):
    expected = [
        (row["sentence_id"], position, word)
        for row in read_rows(data_dir, "tagged_sentences")
        if row["tags"] is None or row["sentence_id"] % 5 == 0
        for position, word in enumerate(row["words"])
    ]
    assert_rows_equal(
        train_noun_tagger(spark, data_dir)
        .filter("is_noun IS NOT NULL")
        .drop("is_noun"),
        expected,
    )


def test_learned_tagger_halves_lexicon_errors_on_held_out_sentences(spark, small):
    gold_tags = {
        row["sentence_id"]: row["tags"] for row in read_rows(small, "tagged_sentences")
    }
    lexicon_tags = {row["word"]: row["tag"] for row in read_rows(small, "word_tags")}
    tagger_errors = lexicon_errors = 0
    for row in train_noun_tagger(spark, small).collect():
        if gold_tags[row.sentence_id]:
            expected_is_noun = "NN" in gold_tags[row.sentence_id][row.position]
            tagger_errors += row.is_noun != expected_is_noun
            lexicon_errors += (
                "NN" in lexicon_tags.get(row.word.lower(), "NN")
            ) != expected_is_noun
    assert 2 * tagger_errors <= lexicon_errors and lexicon_errors > 0


def test_tagging_is_independent_of_partitioning(spark, small, tagger_path):
    tagger = LearnedTagger.load(spark, tagger_path)
    sentences = read_table(spark, small, "tagged_sentences").drop("tags")
    assert_rows_equal(
        tagger.tag(sentences.repartition(7)),
        map(tuple, tagger.tag(sentences).collect()),
    )


def test_tagger_handles_empty_training_set(spark, tiny):
    empty_df = records_to_df(spark, [], "words array<string>, tags array<string>")
    tagger = LearnedTagger.train(empty_df, read_table(spark, tiny, "word_tags"))
    assert (
        tagger.tag(records_to_df(spark, [{"words": ["kitten"]}], "words array<string>"))
        .first()
        .is_noun
        is False
    )


def test_tagger_disambiguates_nouns_by_context(spark, data_with, tagger_path):
    texts = [
        "You should visit the kitten.",
        "Our visit was sloppy! They had 3 violins.",
        None,
        "",
        "?",
    ]
    data_dir = data_with(
        reviews=[review | {"text": text} for review, text in zip(REVIEWS, texts)],
        tagged_sentences=[],
    )
    expected = zip(
        (review["review_id"] for review in REVIEWS),
        [["kitten"], ["visit", "violins"], [], [], []],
    )
    assert_rows_equal(
        tag_review_nouns(spark, data_dir, tagger=tagger_path).select(
            "review_id", "nouns"
        ),
        expected,
    )


def test_nouns_match_token_positions_lexicon_and_training_labels(
    spark, data_dir, small
):
    reviews = {review["review_id"]: review for review in by_hand.load_reviews(data_dir)}
    lexicon_is_noun = {
        row["word"]: "NN" in row["tag"] for row in read_rows(data_dir, "word_tags")
    }
    training_labels = defaultdict(list)
    for row in read_rows(data_dir, "tagged_sentences"):
        for bigram, tag in zip(
            pairwise(map(str.lower, row["words"])), (row["tags"] or [])[1:]
        ):
            training_labels[bigram].append("NN" in tag)
    lexicon_conflicts = {
        bigram
        for bigram, labels in training_labels.items()
        if len(labels) >= 3 and lexicon_is_noun.get(bigram[1], labels[0]) not in labels
    }

    rows = tag_review_nouns(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "reviews"))
    predictions_by_label = defaultdict(list)
    matches_training = []
    for row in rows:
        review = reviews[row.review_id]
        filtered_tokens, words = review["kept"], re.findall(
            r"(?a)\w+|\S", (review["text"] or "").lower()
        )
        assert (row.tokens, row.nouns) == (
            len(filtered_tokens),
            [filtered_tokens[position] for position in row.positions],
        )
        token_set, noun_positions = set(filtered_tokens), set(row.positions)
        for position, bigram in enumerate(
            bigram for bigram in pairwise(["", *words]) if bigram[1] in token_set
        ):
            predictions_by_label[lexicon_is_noun.get(bigram[1])].append(
                position in noun_positions
            )
            if bigram in lexicon_conflicts:
                matches_training.append(
                    (position in noun_positions) == training_labels[bigram][0]
                )
    if data_dir == small:
        assert (
            mean(predictions_by_label[True]) >= 0.85
            and mean(predictions_by_label[False]) <= 0.10
            and mean(matches_training) >= 0.70
        )


def test_external_tagger_receives_full_sentences_in_original_case(spark):
    def tag_nouns_after_article(sentences):
        return [
            [
                "NNS" if previous_word == "The" else "VB"
                for previous_word in ["", *words[:-1]]
            ]
            for words in sentences
        ]

    texts = ["The Kittens chase the puppy. The there; The\n\nviolin. The Kittens", None]
    rule = TermRule(
        default_stop_words(spark),
        tagger=ExternalTagger(lambda: tag_nouns_after_article),
    )
    nouns = rule.terms(
        records_to_df(spark, ({"text": text} for text in texts), "text string")
    )
    assert_rows_equal(nouns, [(["kittens", "kittens"],), ([],)])
