"""Set similarity joins that find the most similar top-term lists without comparing every pair that shares a term.

Each row of ``term_lists`` has run_id, topic and ``members``, the list's distinct term indices. The DataFrame is read
more than once, so it should be materialized.

Individual lists are joined only on rare terms, which bounds the fan-out per join key. If two lists share no rare term,
their overlap depends only on their sets of frequent terms. These sets are therefore deduplicated, and each pair of
distinct sets is compared once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    explode,
    min_by,
    sort_array,
    struct,
)

from topicloom.cluster import materialize

# A term is frequent in a run if it appears in more than this many of the run's lists.
MAX_RARE_LISTS = 32


def compute_max_overlaps(term_lists: DataFrame) -> DataFrame:
    """Return the maximum number of terms ``shared`` by two topics per run_id, omitting runs with no overlap."""
    pairs = generate_candidate_pairs(term_lists, "run_id").filter(
        col("topic") != col("partner.topic")
    )
    return pairs.groupBy("run_id").agg(F.max("shared").alias("shared"))


def find_closest_topics(term_lists: DataFrame, against: str) -> DataFrame:
    """Match each list to the most similar topic of the run given in the column named by ``against``.

    Returns run_id, topic, closest and jaccard, omitting lists with no overlap. ``closest`` is the topic with the
    highest Jaccard similarity, with ties broken by lowest topic index.
    """
    jaccard = col("shared") / (col("size") + col("partner.size") - col("shared"))
    closest = min_by("partner.topic", struct(-jaccard, "partner.topic"))
    pairs = generate_candidate_pairs(term_lists, against)
    return pairs.groupBy("run_id", "topic").agg(
        closest.alias("closest"), F.max(jaccard).alias("jaccard")
    )


def generate_candidate_pairs(term_lists: DataFrame, against: str) -> DataFrame:
    """Return pairs of a list (run_id, topic, size) and a ``partner`` (size, topic), with their ``shared`` term count.

    The best matches are always included with their exact overlap. Other pairs may be missing or undercounted.
    """
    size = F.size("members").alias("size")
    term = explode("members").alias("term")
    probes = term_lists.select(
        col(against).alias("run"), "run_id", "topic", size, "members", term
    )
    candidates = term_lists.select(
        col("run_id").alias("run"),
        struct(size, "topic").alias("partner"),
        "members",
        term,
    )
    frequent_terms = materialize(
        candidates.groupBy("run", "term")
        .count()
        .filter(col("count") > MAX_RARE_LISTS)
        .drop("count")
    )
    rare_term_pairs = _join_on_term(
        probes, candidates.join(frequent_terms, ["run", "term"], "left_anti")
    )

    def build_frequent_term_sets(df: DataFrame, *keys: str) -> DataFrame:
        grouped = df.join(frequent_terms, ["run", "term"], "left_semi").groupBy(
            "run", *keys
        )
        return grouped.agg(sort_array(collect_list("term")).alias("members"))

    probe_sets = build_frequent_term_sets(probes, "run_id", "topic", "size")
    # Among candidates with equal overlap, only the shortest (then the lowest topic index) can be the closest match.
    candidate_sets = (
        build_frequent_term_sets(candidates, "partner")
        .groupBy("run", "members")
        .agg(F.min("partner").alias("partner"))
    )
    set_pairs = _join_on_term(
        probe_sets.select("run", "members").distinct().select("*", term),
        candidate_sets.select("*", term),
    )
    best_matches = (
        set_pairs.filter("is_first")
        .groupBy("run", "members", "shared")
        .agg(F.min("partner").alias("partner"))
    )
    columns = "run_id", "topic", "size", "partner", "shared"
    return rare_term_pairs.select(*columns).union(
        probe_sets.join(best_matches, ["run", "members"]).select(*columns)
    )


def _join_on_term(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on run and term. ``is_first`` flags the row of each pair's lowest shared term, for deduplication."""
    shared_terms = array_intersect("members", "partner_members")
    pairs = probes.join(
        candidates.withColumnRenamed("members", "partner_members"), ["run", "term"]
    )
    return pairs.withColumns(
        {
            "shared": F.size(shared_terms),
            "is_first": array_min(shared_terms) == col("term"),
        }
    )
