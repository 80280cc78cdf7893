"""Exact corpus statistics for choosing preprocessing and vocabulary settings before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    least,
    lit,
    log,
    octet_length,
    posexplode,
    posexplode_outer,
    try_divide,
    when,
)

from topicloom.cluster import materialize
from topicloom.functions.aggregates import aggregate_per_key_value, total
from topicloom.functions.buckets import CORPUS_SIZES, SPLITS, TEST, TRAIN
from topicloom.operators.vectors import build_count_vectors
from topicloom.operators.vocabulary import fit_vocabulary, rank_terms, explode_terms
from topicloom.settings import VOCABULARY_LIMIT
from topicloom.sources.tables import records_to_df

# Maps each preprocessing stage to its output column in ``TermRule.stages``.
STAGES = {"tokens": "tokens", "no_stop_words": "kept", "nouns": "terms"}


def compute_stage_funnel(staged_documents: DataFrame) -> DataFrame:
    """Count the documents, tokens and terms remaining after each preprocessing stage, per split, in a single pass.

    Each document is counted on the row of its first term, so one aggregation by term supplies all metrics.
    """
    exploded_terms = (
        staged_documents.select(
            "split", posexplode(array(*STAGES.values())).alias("stage", "left")
        )
        .withColumn("length", F.size("left"))
        .select(
            "split",
            "stage",
            "length",
            posexplode_outer("left").alias("position", "term"),
        )
    )
    term_stats = exploded_terms.groupBy("split", "stage", "term").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("documents"),
        count("term").alias("tokens"),
        F.max("length").alias("longest"),
    )
    all_keys = (
        {"split": split, "stage": stage}
        for split in SPLITS
        for stage in range(len(STAGES))
    )
    return (
        term_stats.unionByName(
            records_to_df(
                staged_documents.sparkSession, all_keys, "split string, stage int"
            ),
            allowMissingColumns=True,
        )
        .groupBy("split", get(lit(list(STAGES)), "stage").alias("stage"))
        .agg(
            total("documents").alias("documents"),
            total("documents", col("term").isNotNull()).alias("nonempty_documents"),
            total("tokens").alias("tokens"),
            count("term").alias("distinct_terms"),
            coalesce(F.max("longest"), lit(0)).alias("longest"),
        )
    )


def profile_corpus_sizes(documents: DataFrame) -> DataFrame:
    """Compute document counts and training vocabulary statistics for each nested corpus size.

    Requires the ``terms``, ``split`` and ``smallest_size`` columns.
    """
    is_train = col("split") == TRAIN
    in_corpus = {size: col("smallest_size") <= size for size in CORPUS_SIZES}
    term_counts = (
        explode_terms(documents.filter(is_train), "smallest_size")
        .groupBy("term")
        .agg(
            *(
                count_if(in_corpus[size]).alias(f"tokens_{size}")
                for size in CORPUS_SIZES
            )
        )
    )
    counts = (
        documents.groupBy("smallest_size", "split")
        .count()
        .unionByName(term_counts, allowMissingColumns=True)
    )

    def build_metrics(size: int) -> dict[str, Column]:
        distinct_terms = count_if(col(f"tokens_{size}") > 0)
        return {
            "documents": total("count", in_corpus[size]),
            "train_documents": total("count", in_corpus[size] & is_train),
            "train_tokens": total(f"tokens_{size}"),
            "distinct_terms": distinct_terms,
            "vocab_size": least(distinct_terms, lit(VOCABULARY_LIMIT)).cast("int"),
        }

    return aggregate_per_key_value(counts, "size", CORPUS_SIZES, build_metrics)


def summarize_written_sizes(corpora: DataFrame) -> DataFrame:
    """Summarize the written corpora (review_id, text, size) by size, for reconciliation with the source."""
    review_stats = corpora.groupBy("size", "review_id").agg(
        count("*").alias("copies"),
        count_if(col("text").isNull()).alias("nulls"),
        F.sum(octet_length("text")).alias("bytes"),
    )

    def build_metrics(size: int) -> dict[str, Column]:
        in_corpus = col("size") == size
        return {
            "documents": total("copies", in_corpus),
            "distinct_reviews": count_if(in_corpus),
            "null_texts": total("nulls", in_corpus),
            "text_bytes": total("bytes", in_corpus),
            "first_id": F.min(when(in_corpus, col("review_id"))),
            "last_id": F.max(when(in_corpus, col("review_id"))),
        }

    return aggregate_per_key_value(review_stats, "size", CORPUS_SIZES, build_metrics)


def compute_vocabulary_coverage(
    documents: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute train and test token coverage and the number of test documents left empty, per vocabulary size limit."""
    vocabulary = fit_vocabulary(documents.filter(col("split") == TRAIN), max(limits))
    ranked_counts = vocabulary["term_count"].to_numpy()
    test_documents = documents.filter(col("split") == TEST).select(
        "terms", F.size("terms").alias("length")
    )

    def build_metrics(limit: int) -> dict[str, Column]:
        n_in_vocab = F.size(F.filter("term_indices", lambda index: index < limit))
        test_tokens = total(
            aggregate(
                F.slice("term_counts", 1, n_in_vocab), lit(0), lambda acc, n: acc + n
            )
        )
        return {
            "vocab_size": lit(min(limit, len(vocabulary))),
            "train_tokens": lit(int(ranked_counts[:limit].sum())).cast("bigint"),
            "test_tokens": test_tokens,
            "test_coverage": try_divide(test_tokens, F.sum("length")),
            "emptied_test_documents": count_if((col("length") > 0) & (n_in_vocab == 0)),
        }

    return aggregate_per_key_value(
        build_count_vectors(test_documents, vocabulary),
        "size_limit",
        limits,
        build_metrics,
    )


def compute_unigram_perplexity(
    documents: DataFrame, limit: int = VOCABULARY_LIMIT
) -> DataFrame:
    """Compute log likelihood and perplexity per split for a unigram baseline fitted on training term frequencies."""
    count_cols = {TRAIN: col("term_count"), TEST: col("test_count")}
    counts = materialize(
        explode_terms(documents, "split")
        .groupBy("term")
        .agg(
            count_if(col("split") == TRAIN).alias("term_count"),
            count_if(col("split") == TEST).alias("test_count"),
        )
    )
    vocabulary = rank_terms(counts.filter(col("term_count") > 0), limit)
    in_vocab = col("term_index").isNotNull()

    def build_metrics(split: str) -> dict[str, Column]:
        n_tokens = total(count_cols[split], in_vocab)
        log_normalizer = coalesce(
            n_tokens * log(total("term_count", in_vocab)), lit(0.0)
        )
        return {
            "tokens": n_tokens,
            "unknown_tokens": total(count_cols[split], ~in_vocab) - n_tokens,
            "log_likelihood": total(count_cols[split] * log("term_count"), in_vocab)
            - log_normalizer,
        }

    report = aggregate_per_key_value(
        vocabulary.unionByName(counts, allowMissingColumns=True),
        "split",
        SPLITS,
        build_metrics,
    )
    log_perplexity = try_divide(-col("log_likelihood"), "tokens")
    return report.withColumns(
        {"log_perplexity": log_perplexity, "perplexity": exp(log_perplexity)}
    )
