"""Topic mix reports for a saved model, by review, month, business and star rating."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from topicloom.cluster import new_shared_path
from topicloom.operators import topic_mixes
from topicloom.operators.inference import infer_topic_mixes
from topicloom.plans.inputs import EM_MODEL, read_review_texts, load_saved_model
from topicloom.sources.tables import write_table

_HAS_TOKENS = "tokens > 0"


def review_topic_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = EM_MODEL,
) -> DataFrame:
    """Return the share of each topic in each review, and write the ``mixes`` table with one row per review."""
    mixes = write_table(
        _mixes(spark, data_dir, model),
        output_dir or new_shared_path(spark, "mixes"),
        "mixes",
    )
    return topic_mixes.explode_topic_shares(mixes, "review_id", "tokens").select(
        "review_id", "topic", "tokens", "share"
    )


def topic_top_reviews(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL, count: int = 10
) -> DataFrame:
    """Return the most representative reviews for each topic, to help label it."""
    return topic_mixes.select_top_reviews(
        _mixes(spark, data_dir, model).filter(_HAS_TOKENS), count
    )


def topic_share_by_month(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Compute each topic's mean share by review month."""
    month = coalesce(
        date_format(col("posted_at").cast("date"), "yyyy-MM"), lit("unknown")
    )
    return topic_mixes.compute_mean_shares(
        _mixes(spark, data_dir, model, month.alias("month")).filter(_HAS_TOKENS),
        "month",
    )


def business_topic_profile(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Compute each topic's mean share per business and its lift over the share across all businesses' reviews."""
    mixes = _mixes(
        spark, data_dir, model, "business_id", where=col("business_id").isNotNull()
    )
    return topic_mixes.compute_share_lifts(mixes.filter(_HAS_TOKENS), "business_id")


def topic_star_ratings(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Aggregate star ratings by topic to show which topics are associated with high or low ratings."""
    mixes = _mixes(spark, data_dir, model, "stars", where=col("stars").between(1, 5))
    return topic_mixes.aggregate_star_ratings(mixes.filter(_HAS_TOKENS))


def estimate_topic_prior(
    spark: SparkSession, data_dir: str, model: str = EM_MODEL
) -> DataFrame:
    """Fit an asymmetric document-topic prior to the topic mixes, since the EM optimizer cannot learn one."""
    return topic_mixes.estimate_prior(
        _mixes(spark, data_dir, model).filter(_HAS_TOKENS)
    )


def _mixes(
    spark: SparkSession,
    data_dir: str,
    model: str,
    *columns: Column | str,
    where: Column | None = None
) -> DataFrame:
    """Infer topic mixes and return review_id, ``columns``, tokens and mix for each distinct review.

    Deduplication runs after inference, once the text is reduced to k topic shares, to avoid shuffling review text.
    """
    documents = read_review_texts(spark, data_dir, "review_id", *columns)
    topic_model = load_saved_model(spark, data_dir, model)
    mixes = infer_topic_mixes(
        documents if where is None else documents.filter(where), topic_model
    )
    return mixes.drop("log_likelihood").dropDuplicates(["review_id"])
