"""Analyses of the top-term lists of past runs: rows of run_id, corpus, topic, term_indices, term_weights.

Duplicate rows are counted once, except in the audit, which reports them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    greatest,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from topicloom.cluster import broadcast_if_small, materialize
from topicloom.functions.aggregates import total
from topicloom.operators.overlaps import find_closest_topics, compute_max_overlaps
from topicloom.settings import TOP_TERMS

LABEL_WORDS = 3
# Upper bound on the sum of a topic's listed probabilities: 1 plus a rounding tolerance.
MAX_WEIGHT_SUM = 1.000001
# Topics are grouped into blocks of this size before the join with run stats, so even a large run has only a few rows.
_BLOCK_TOPICS = 4_096
_TOPIC_KEY = ["run_id", "topic"]


def decode_indices(run_topics: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Decode each topic into ``term_words`` (null for an unknown index), an ``unknown`` count and a ``label``."""
    entries = _join_vocabulary(_deduplicate_topics(run_topics, "corpus"), vocabularies)
    term_entry = when(col("position").isNotNull(), struct("position", "term"))
    decoded = entries.groupBy(*_TOPIC_KEY).agg(
        sort_array(collect_list(term_entry))["term"].alias("term_words")
    )
    known_terms = array_compact("term_words")
    return decoded.withColumns(
        {
            "unknown": size("term_words") - size(known_terms),
            "label": array_join(F.slice(known_terms, 1, LABEL_WORDS), " "),
        }
    )


def audit_run_topics(
    run_topics: DataFrame, run_stats: DataFrame, vocabularies: DataFrame
) -> DataFrame:
    """Validate the stored topics and return violation counts and an ``ok`` flag for each run."""
    weights = col("term_weights")
    indices = col("term_indices")
    bad_weights = (
        (array_min(weights) <= 0)
        | (weights != sort_array(weights, asc=False))
        | (
            aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
            > MAX_WEIGHT_SUM
        )
    )
    topics = run_topics.groupBy(*_TOPIC_KEY).agg(
        count("*").alias("copies"),
        first("corpus").alias("corpus"),
        first(indices).alias("term_indices"),
        first(size(indices) != TOP_TERMS).alias("bad_length"),
        first(bad_weights).alias("bad_weights"),
        first(size(array_distinct(indices)) < size(indices)).alias("repeats"),
    )
    is_unknown = col("position").isNotNull() & col("term").isNull()
    topic_checks = (
        _join_vocabulary(topics, vocabularies)
        .groupBy(*_TOPIC_KEY, "copies", "bad_length", "bad_weights")
        .agg(bool_or(col("repeats") | is_unknown).alias("bad_indices"))
    )
    check_columns = ("bad_length", "bad_weights", "bad_indices")
    blocks = topic_checks.groupBy("run_id", floor(col("topic") / _BLOCK_TOPICS)).agg(
        collect_list("topic").alias("numbers"),
        F.sum(col("copies") - 1).alias("repeats"),
        *(count_if(column).alias(column) for column in check_columns),
    )
    expected_k = col("expected_k")
    present_count = size(
        F.filter("numbers", lambda topic: topic.between(0, expected_k - 1))
    )
    aggregations = {
        "topics": F.sum(size("numbers")),
        "repeated_rows": F.sum("repeats"),
        "expected_k": F.max(expected_k),
        "missing_topics": F.max(expected_k) - F.sum("present"),
        **{column: F.sum(column) for column in check_columns},
    }
    expected = run_stats.groupBy("run_id").agg(F.max("k").alias("expected_k"))
    by_run = (
        blocks.join(expected, "run_id", "left")
        .withColumn("present", present_count)
        .groupBy("run_id")
    )
    report = by_run.agg(
        *(expr.cast("int").alias(name) for name, expr in aggregations.items())
    )
    passes_checks = greatest("missing_topics", "repeated_rows", *check_columns) == 0
    return report.withColumn("ok", expected_k.eqNullSafe(col("topics")) & passes_checks)


def compute_topic_diversity(run_topics: DataFrame) -> DataFrame:
    """Compute each run's topic diversity (distinct terms / listed terms) and maximum pairwise term overlap."""
    term_sets = materialize(_topic_term_sets(run_topics))
    entries = term_sets.select(
        "run_id", posexplode_outer("members").alias("position", "term_index")
    )
    is_first_entry = coalesce("position", lit(0)) == 0
    term_stats = entries.groupBy("run_id", "term_index").agg(
        count_if(is_first_entry).alias("topics"), count("term_index").alias("listings")
    )
    topic_count = total("topics")
    listed_count = total("listings")
    distinct_count = count("term_index")
    return (
        term_stats.unionByName(
            compute_max_overlaps(term_sets), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(
            topic_count.cast("int").alias("topics"),
            listed_count.cast("int").alias("listed_terms"),
            distinct_count.cast("int").alias("distinct_terms"),
            try_divide(distinct_count, listed_count).alias("diversity"),
            when(topic_count > 1, coalesce(F.max("shared"), lit(0)))
            .cast("int")
            .alias("max_overlap"),
        )
    )


def compute_topic_stability(run_topics: DataFrame) -> DataFrame:
    """Match each topic to the closest topic (by Jaccard similarity) of the previous run on the same corpus."""
    runs = run_topics.groupBy("corpus", "run_id").agg(
        F.min("topic").alias("lowest_topic")
    )
    term_sets = materialize(
        _topic_term_sets(run_topics).join(_with_previous_run(runs), "run_id")
    )
    # A topic that shares no term with the previous run ties with all its topics, so fall back to the lowest topic id.
    return term_sets.join(
        find_closest_topics(term_sets, against="previous_run_id"), _TOPIC_KEY, "left"
    ).select(
        *_TOPIC_KEY,
        "previous_run_id",
        coalesce("closest", "previous_lowest_topic").alias("previous_topic"),
        when(col("previous_run_id").isNotNull(), coalesce("jaccard", lit(0.0))).alias(
            "jaccard"
        ),
    )


def find_generic_terms(
    run_topics: DataFrame, vocabularies: DataFrame, share_denominator: int
) -> DataFrame:
    """Find terms listed in at least 1 / ``share_denominator`` of a corpus's topics, with coverage and mean position."""
    entries = _explode_term_indices(_deduplicate_topics(run_topics, "corpus"))
    term_ranks = entries.groupBy(*_TOPIC_KEY, "corpus", "term_index").agg(
        (F.min("position") + 1).alias("place")
    )
    term_stats = term_ranks.groupBy("corpus", "term_index").agg(
        count("*").alias("lists"),
        count_distinct("run_id").alias("runs"),
        avg("place").alias("mean_position"),
    )
    topic_counts = (
        run_topics.select("corpus", *_TOPIC_KEY)
        .distinct()
        .groupBy("corpus")
        .agg(count("*").alias("all_lists"))
    )
    generic_terms = term_stats.join(topic_counts, "corpus").filter(
        col("lists") * share_denominator >= col("all_lists")
    )
    list_share = col("lists") / col("all_lists")
    decoded = generic_terms.join(vocabularies, ["corpus", "term_index"])
    return decoded.select(
        "corpus",
        "term",
        "lists",
        "runs",
        list_share.alias("list_share"),
        "mean_position",
    )


def _deduplicate_topics(run_topics: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by topic key. This also partitions by that key, so regrouping later needs no further shuffle."""
    return run_topics.select(*_TOPIC_KEY, *columns, "term_indices").dropDuplicates(
        _TOPIC_KEY
    )


def _explode_term_indices(topics: DataFrame) -> DataFrame:
    """Explode to one row per position and term_index. An empty list yields one row with both null."""
    return topics.select(
        "*", posexplode_outer("term_indices").alias("position", "term_index")
    ).drop("term_indices")


def _topic_term_sets(run_topics: DataFrame) -> DataFrame:
    return _deduplicate_topics(run_topics).select(
        *_TOPIC_KEY, array_distinct("term_indices").alias("members")
    )


def _join_vocabulary(topics: DataFrame, vocabularies: DataFrame) -> DataFrame:
    return _explode_term_indices(topics).join(
        broadcast_if_small(vocabularies), ["corpus", "term_index"], "left"
    )


def _with_previous_run(runs: DataFrame) -> DataFrame:
    """Return run_id, previous_run_id and previous_lowest_topic, using the next lower run_id on the same corpus.

    A window per corpus would put a large corpus into one task. The runs are instead range-partitioned into even
    sizes; only the first run of a partition needs a boundary lookup, for the last run of the preceding partition.
    """
    partitioned = runs.repartitionByRange("corpus", "run_id").withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn("run", struct("run_id", "lowest_topic"))
    )
    previous_partition_max = lag(F.max("run")).over(
        Window.partitionBy("corpus").orderBy("slice")
    )
    boundaries = partitioned.groupBy("corpus", "slice").agg(
        previous_partition_max.alias("last_before")
    )
    previous = coalesce(
        lag("run").over(Window.partitionBy("corpus", "slice").orderBy("run_id")),
        "last_before",
    )
    return (
        partitioned.join(boundaries, ["corpus", "slice"])
        .withColumn("previous", previous)
        .select(
            "run_id",
            col("previous.run_id").alias("previous_run_id"),
            col("previous.lowest_topic").alias("previous_lowest_topic"),
        )
    )
