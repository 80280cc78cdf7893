"""Reports over the topic mixes of reviews: rows with an array ``mix`` of topic shares."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    log,
    posexplode,
    row_number,
)

from topicloom.cluster import materialize
from topicloom.functions.aggregates import total
from topicloom.functions.dirichlet import fit_dirichlet_mle

# Mixes are treated as equal if all their shares agree within this tolerance.
_SHARE_TOLERANCE = 1e-7


def explode_topic_shares(mixes: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode to one row per mix and topic: ``columns``, topic, share."""
    return (
        mixes.select(*columns, "mix")
        .select("*", posexplode("mix").alias("topic", "share"))
        .drop("mix")
    )


def select_top_reviews(mixes: DataFrame, top_n: int) -> DataFrame:
    """Select the reviews with the highest share of each topic. Each task shuffles only its local ``top_n``."""
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("share"), "review_id")
    )
    ranked = explode_topic_shares(mixes, "review_id", "tokens").withColumn("rank", rank)
    return ranked.filter(col("rank") <= top_n).select(
        "topic", "rank", "review_id", "tokens", "share"
    )


def compute_mean_shares(mixes: DataFrame, group_column: str) -> DataFrame:
    """Compute the number of ``reviews`` and their ``mean_share`` by ``group_column`` and topic."""
    by_topic = explode_topic_shares(mixes, group_column).groupBy(group_column, "topic")
    return by_topic.agg(count("*").alias("reviews"), avg("share").alias("mean_share"))


def compute_share_lifts(mixes: DataFrame, group_column: str) -> DataFrame:
    """Return ``compute_mean_shares`` plus ``lift``: the group's mean share divided by the overall mean share."""
    means = materialize(compute_mean_shares(mixes, group_column))
    overall_share = F.sum(col("mean_share") * col("reviews")) / F.sum("reviews")
    overall_means = means.groupBy("topic").agg(overall_share.alias("overall"))
    lift = col("mean_share") / col("overall")
    return means.join(broadcast(overall_means), "topic").select(
        *means.columns, lift.alias("lift")
    )


def aggregate_star_ratings(mixes: DataFrame) -> DataFrame:
    """Compute each topic's total share, share-weighted mean ``stars``, and fraction from one- or two-star reviews."""
    weight = F.sum("share")
    return (
        explode_topic_shares(mixes, "stars")
        .groupBy("topic")
        .agg(
            weight.alias("weight"),
            (F.sum(col("share") * col("stars")) / weight).alias("mean_stars"),
            (total("share", col("stars") <= 2) / weight).alias("low_share"),
        )
    )


def estimate_prior(mixes: DataFrame) -> DataFrame:
    """Return each topic's ``mean_share`` and maximum-likelihood Dirichlet ``alpha`` (null if all mixes are equal).

    The k mean log shares are sufficient statistics for the likelihood, so the data is read in a single aggregation.
    """
    stats = (
        explode_topic_shares(mixes)
        .groupBy("topic")
        .agg(
            avg("share").alias("mean_share"),
            avg(log("share")).alias("mean_log"),
            (F.max("share") - F.min("share")).alias("range"),
        )
        .toArrow()
        .sort_by("topic")
    )
    alpha = pa.nulls(len(stats), pa.float64())
    if np.any(stats["range"].to_numpy() > _SHARE_TOLERANCE):
        alpha = pa.array(
            fit_dirichlet_mle(
                stats["mean_share"].to_numpy(), stats["mean_log"].to_numpy()
            )
        )
    return mixes.sparkSession.createDataFrame(
        stats.select(["topic", "mean_share"]).append_column("alpha", alpha)
    )
