"""Text preprocessing stages as standalone jobs, for inspecting and tuning the model's input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    expr,
    size,
    transform,
    when,
)

from topicloom.cluster import new_shared_path
from topicloom.functions.buckets import split_bucket, assign_split
from topicloom.functions.spelling import looks_like_noun
from topicloom.functions.text import UNICODE_TOKEN_PATTERN, is_noun_tag, tokens
from topicloom.operators.corpus_profiles import compute_stage_funnel
from topicloom.operators.splits import with_hash_split
from topicloom.operators.tagging import LearnedTagger, evaluate_lexicon_rule
from topicloom.operators.terms import TermRule, WordList, with_empty_reason
from topicloom.plans.inputs import read_review_texts
from topicloom.sources.tables import read_table, read_texts, write_table

# Hold out one in every N tagged sentences from training to evaluate the tagger.
HELD_OUT_ONE_IN = 5


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase ASCII tokens of at least four characters, preserving order."""
    return read_review_texts(spark, data_dir, "review_id").select(
        "review_id", tokens().alias("tokens")
    )


def tokenize_unicode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Unicode tokens and its token count under the ASCII tokenizer, which splits at accents."""
    return read_texts(spark, data_dir, "documents").select(
        "doc_id",
        tokens(pattern=UNICODE_TOKEN_PATTERN).alias("tokens"),
        size(tokens()).alias("ascii_tokens"),
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each review's stop words, preserving order and duplicates in the remaining tokens."""
    stages = TermRule.from_tables(spark, data_dir, nouns_only=False).stages(
        read_review_texts(spark, data_dir, "review_id")
    )
    return stages.select(
        "review_id", "kept", (size("tokens") - size("kept")).alias("removed")
    )


def keep_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns using the lexicon, counting dropped non-nouns and retained out-of-lexicon words."""
    rule = TermRule.from_tables(spark, data_dir)
    stages = rule.stages(read_review_texts(spark, data_dir, "review_id"))
    return (
        WordList(rule.word_tags)
        .remove(stages, "terms", "unlisted")
        .select(
            "review_id",
            col("terms").alias("nouns"),
            (size("kept") - size("terms")).alias("dropped"),
            size("unlisted").alias("unlisted"),
        )
    )


def default_noun_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns using the built-in spelling heuristic.

    Also count the heuristic's false negatives and false positives relative to the lexicon.
    """
    rule = TermRule(read_table(spark, data_dir, "stop_words"), by_spelling=True)
    word_tags = read_table(spark, data_dir, "word_tags")
    stages = rule.stages(read_review_texts(spark, data_dir, "review_id"))
    stages = WordList(word_tags.filter(is_noun_tag("tag"))).keep(
        stages, "kept", "listed_nouns"
    )
    stages = WordList(word_tags.filter(~is_noun_tag("tag"))).keep(
        stages, "terms", "kept_others"
    )
    return stages.select(
        "review_id",
        size("kept").alias("tokens"),
        col("terms").alias("nouns"),
        size(F.filter("listed_nouns", lambda token: ~looks_like_noun(token))).alias(
            "lost_nouns"
        ),
        size("kept_others").alias("kept_others"),
    )


def tag_review_nouns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tagger: str | None = None,
) -> DataFrame:
    """Return each review's nouns and their token positions, as predicted by a trained tagger from sentence context.

    ``tagger`` is the path to a saved tagger. If omitted, one is trained on ``tagged_sentences`` and saved as
    ``tagger`` in ``output_dir``. Stop words are excluded from both tokens and nouns.
    """
    if tagger is None:
        tagger = f"{output_dir or new_shared_path(spark, 'tagging')}/tagger"
        tagged_sentences = read_texts(spark, data_dir, "tagged_sentences").filter(
            col("tags").isNotNull()
        )
        LearnedTagger.train(
            tagged_sentences, read_table(spark, data_dir, "word_tags")
        ).save(spark, tagger)
    predictions = LearnedTagger.load(spark, tagger).judge_tokens(
        read_review_texts(spark, data_dir, "review_id")
    )
    is_stop_word = WordList(read_table(spark, data_dir, "stop_words")).holds_sql(
        "pair.token"
    )
    token_pairs = predictions.select(
        "review_id", arrays_zip(tokens().alias("token"), "is_noun").alias("pairs")
    )
    filtered_pairs = token_pairs.withColumn(
        "pairs", expr(f"filter(pairs, pair -> NOT {is_stop_word})")
    )
    return filtered_pairs.select(
        "review_id",
        size("pairs").alias("tokens"),
        F.filter("pairs", lambda pair: pair["is_noun"])["token"].alias("nouns"),
        array_compact(
            transform("pairs", lambda pair, index: when(pair["is_noun"], index))
        ).alias("positions"),
    )


def noun_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon noun filter's precision and recall against manual tags for listed, unlisted and all words."""
    sentences = read_texts(spark, data_dir, "tagged_sentences")
    return evaluate_lexicon_rule(
        sentences,
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "word_tags"),
    )


def train_noun_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a noun tagger on manually tagged sentences, then tag each word of the untagged and held-out sentences.

    If ``output_dir`` is set, the tagger is saved there as ``tagger``.
    """
    sentences = read_texts(spark, data_dir, "tagged_sentences")
    is_train = col("tags").isNotNull() & (col("sentence_id") % HELD_OUT_ONE_IN != 0)
    tagger = LearnedTagger.train(
        sentences.filter(is_train), read_table(spark, data_dir, "word_tags")
    )
    if output_dir is not None:
        tagger.save(spark, f"{output_dir}/tagger")
    return tagger.tag(sentences.filter(~is_train).drop("tags"))


def handle_empty_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reviews that have no terms after preprocessing, with the reason for each.

    The same pass writes the non-empty reviews to the ``corpus/usable=true`` partition.
    """
    stages = TermRule.from_tables(spark, data_dir).stages(
        read_review_texts(spark, data_dir, "review_id")
    )
    has_terms = (size("terms") > 0).alias("usable")
    annotated = with_empty_reason(stages).select(
        "review_id", "terms", "reason", "placeholder", has_terms
    )
    stored = write_table(
        annotated,
        output_dir or new_shared_path(spark, "corpus"),
        "corpus",
        partition_by="usable",
    )
    return stored.filter(~col("usable")).select("review_id", "reason", "placeholder")


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the reviews 80/20 by ID hash into the ``reviews/split=train`` and ``reviews/split=test`` partitions."""
    reviews = with_hash_split(
        read_table(spark, data_dir, "reviews").withColumn("bucket", split_bucket())
    )
    stored = write_table(
        reviews,
        output_dir or new_shared_path(spark, "split"),
        "reviews",
        partition_by="split",
    )
    return stored.select("review_id", "bucket", "split")


def preprocessing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, tokens and distinct terms remaining after each preprocessing stage, per split."""
    reviews = read_review_texts(spark, data_dir, assign_split().alias("split"))
    return compute_stage_funnel(TermRule.from_tables(spark, data_dir).stages(reviews))
