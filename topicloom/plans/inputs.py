"""Readers for the inputs shared by most jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.cluster import ensure_min_partitions
from topicloom.functions.buckets import assign_split
from topicloom.functions.text import ASCII_TOKEN_PATTERN
from topicloom.model import Model, read_saved_settings, read_saved_terms
from topicloom.operators.terms import TermRule
from topicloom.settings import EM
from topicloom.sharded_model import build_model_from_terms, load_model
from topicloom.sources.tables import read_table

# The saved models and saved vocabulary that jobs use by default.
EM_MODEL = "em_10"
ONLINE_MODEL = "online_10"
SAVED_CORPUS = "5G"


def read_review_terms(
    spark: SparkSession, data_dir: str, *columns: Column | str, split: str | None = None
) -> DataFrame:
    """Read ``columns`` and the noun ``terms`` of each review row, optionally filtered to one split."""
    return TermRule.from_tables(spark, data_dir).terms(
        read_review_texts(spark, data_dir, *columns, split=split)
    )


def read_review_texts(
    spark: SparkSession, data_dir: str, *columns: Column | str, split: str | None = None
) -> DataFrame:
    """Read ``columns`` and the ``text`` of each review row, optionally filtered to one split."""
    reviews = read_table(spark, data_dir, "reviews")
    if split is not None:
        reviews = reviews.filter(assign_split() == split)
    return ensure_min_partitions(reviews.select(*columns, "text"))


def model_terms(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Read model, term_index, term and weights for one saved model, or for all models in the ``model_terms`` table.

    In every job, ``model`` is either a name in this table or the path of a saved model.
    """
    if model is not None and _is_path(model):
        name = lit(get_model_name(model)).alias("model")
        return read_saved_terms(spark, model).select(
            name, "term_index", "term", "weights"
        )
    models = read_table(spark, data_dir, "model_terms")
    return models if model is None else models.filter(col("model") == model)


def load_saved_model(
    spark: SparkSession, data_dir: str, model: str, optimizer: str = EM
) -> Model:
    """Load a saved model. The ``model_terms`` table stores no priors, so its models use the ``optimizer`` defaults."""
    if _is_path(model):
        return load_model(spark, model)
    return build_model_from_terms(model_terms(spark, data_dir, model), optimizer)


def read_token_pattern(spark: SparkSession, model: str | None) -> str:
    """Return the token pattern that a saved model was fitted with."""
    return (
        read_saved_settings(spark, model)["pattern"]
        if model and _is_path(model)
        else ASCII_TOKEN_PATTERN
    )


def get_model_name(model: str) -> str:
    return model.rstrip("/").rpartition("/")[2]


def _is_path(model: str) -> bool:
    return "/" in model
