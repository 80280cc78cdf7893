"""Corpus statistics from mergeable sketches, computed in a single pass with fixed memory and no shuffle of terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
)

from topicloom.functions.aggregates import aggregate_per_key_value, total
from topicloom.functions.buckets import CORPUS_SIZES
from topicloom.operators.vocabulary import explode_terms
from topicloom.settings import VOCABULARY_LIMIT

# Each task emits a sketch. A large corpus yields too many for one task to merge, so they are first merged in groups.
_MERGE_GROUPS = 512
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch's error is at most 3.5 / (items tracked) of the row count, here under 10% of the threshold.
_TRACKED_PER_REPORTED = 40


def estimate_vocabulary_growth(documents: DataFrame) -> DataFrame:
    """Compute exact document and token counts and an approximate distinct term count for each nested corpus size."""
    exploded_terms = documents.select(
        "smallest_size", posexplode_outer("terms").alias("position", "term")
    )
    partial_aggs = exploded_terms.groupBy("smallest_size", _merge_group()).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("documents"),
        count("term").alias("tokens"),
        hll_sketch_agg("term", _REGISTER_BITS).alias("sketch"),
    )

    def build_metrics(size: int) -> dict[str, Column]:
        in_corpus = col("smallest_size") <= size
        estimate = hll_sketch_estimate(hll_union_agg(when(in_corpus, col("sketch"))))
        return {
            "documents": total("documents", in_corpus),
            "tokens": total("tokens", in_corpus),
            "approx_terms": coalesce(estimate, lit(0)),
        }

    report = aggregate_per_key_value(partial_aggs, "size", CORPUS_SIZES, build_metrics)
    return report.withColumn("over_limit", col("approx_terms") > VOCABULARY_LIMIT)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return (value, estimate, rows) for values of ``column`` estimated to occur in at least ``min_share`` of rows."""
    top_k = int(1.1 / min_share) + 1
    max_tracked = top_k * _TRACKED_PER_REPORTED
    partial_aggs = df.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(`{column}`, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to merge.
    merged = partial_aggs.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_values = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
            "value", "estimate"
        ),
        "rows",
    )
    return top_values.filter(col("estimate") >= min_share * col("rows"))


def find_frequent_terms(documents: DataFrame, min_share: float) -> DataFrame:
    """Return the terms whose estimated count is at least ``min_share`` of all tokens."""
    return find_frequent_values(explode_terms(documents), "term", min_share).toDF(
        "term", "approx_count", "total_tokens"
    )


def compute_length_quantiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the document count and the document length quantile (in terms) for each split and percentile.

    The distinct lengths sum to at most the token count, so the length histogram has fewer than sqrt(2 * tokens) rows.
    This makes it as compact as a sketch while giving exact results.
    """
    split_window = Window.partitionBy("split")
    histogram = documents.groupBy("split", F.size("terms").alias("length")).count()
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("count").over(split_window.orderBy("length")),
            "documents": F.sum("count").over(split_window),
        }
    )
    return (
        cumulative_counts.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(100 * col("up_to_here") >= col("percentile") * col("documents"))
        .groupBy("split", "percentile", "documents")
        .agg(F.min("length").alias("approx_length"))
    )


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS
