"""Streaming jobs that label incoming reviews with a saved model, or incrementally train a model on them."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, when

from topicloom.cluster import new_shared_path, ensure_min_partitions
from topicloom.fitting import Schedule, TrainingSet, continue_fit
from topicloom.functions.buckets import assign_mini_batch
from topicloom.model import INIT_WEIGHT, Model, TopicModel, is_saved
from topicloom.operators.inference import infer_topic_mixes, dominant_topic
from topicloom.operators.topic_terms import compute_term_probabilities
from topicloom.operators.vocabulary import collect_vocabulary
from topicloom.plans.inputs import EM_MODEL, SAVED_CORPUS, load_saved_model
from topicloom.settings import MINI_BATCHES, ONLINE, RunSettings
from topicloom.sources import files
from topicloom.sources.tables import read_vocabulary, stream_table, write_table
from topicloom.streaming.running import run_available_now, deduplicate_stream

_LABELS_SCHEMA = "review_id string, tokens int, topic int, top_share double"


def stream_topic_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = EM_MODEL,
) -> DataFrame:
    """Label incoming reviews with their dominant topic, appending each to the ``labels`` table exactly once.

    A sharded model is joined to one micro-batch at a time, and each batch's labels are written to their own partition.
    """
    output_dir = output_dir or new_shared_path(spark, "labels")
    path = f"{output_dir}/labels"
    topic_model = load_saved_model(spark, data_dir, model)
    reviews = stream_table(spark, data_dir, "reviews").select("review_id", "text")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(_label_reviews(batch_df, topic_model), path, f"batch={batch_id}")

    if isinstance(topic_model, TopicModel):
        labels = deduplicate_stream(_label_reviews(reviews, topic_model), "review_id")
        writer = labels.writeStream.format("parquet").option("path", path)
    else:
        writer = deduplicate_stream(reviews, "review_id").writeStream.foreachBatch(
            write_batch
        )
    run_available_now(spark, writer, output_dir, "labels")
    return spark.read.schema(_LABELS_SCHEMA).parquet(path).drop("batch")


def stream_online_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corpus: str = SAVED_CORPUS,
    k: int = 10,
) -> DataFrame:
    """Train a model on incoming reviews using a saved vocabulary, and return P(term|topic) for the latest model."""
    output_dir = output_dir or new_shared_path(spark, "topics")
    vocabulary = collect_vocabulary(read_vocabulary(spark, data_dir, corpus))
    learner = StreamLearner(
        spark,
        f"{output_dir}/models",
        vocabulary,
        RunSettings.usual(ONLINE, k, MINI_BATCHES),
    )
    writer = (
        stream_table(spark, data_dir, "reviews").select("review_id", "text").writeStream
    )
    run_available_now(spark, writer.foreachBatch(learner.learn), output_dir, "models")
    return compute_term_probabilities(learner.latest().terms(spark))


@dataclass(frozen=True, eq=False)
class StreamLearner:
    """Updates an online model with each batch of a stream, in ``settings.iterations`` mini-batch steps.

    Each update is weighted by the batch's share of all tokens seen so far, so a small batch cannot outweigh a large
    backlog. The model after batch n is saved as ``batch=<n>``; a replayed batch is skipped because its model already
    exists.
    """

    spark: SparkSession
    folder: str
    vocabulary: pa.Table
    settings: RunSettings

    def learn(self, reviews: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch={batch_id:012d}"
        if is_saved(self.spark, path):
            return
        model = self.latest()
        documents = ensure_min_partitions(reviews).select(
            assign_mini_batch().alias("batch"), "text"
        )
        with TrainingSet.encode(documents, self.vocabulary) as training_set:
            if training_set.documents:
                model = self._updated(model, training_set)
        model.save(self.spark, path)

    def latest(self) -> TopicModel:
        """Load the model from the last completed batch, or return a uniform model if no batch has completed yet."""
        for name in reversed(files.list_names(self.spark, self.folder, "batch=")):
            if is_saved(self.spark, f"{self.folder}/{name}"):
                return TopicModel.load(self.spark, f"{self.folder}/{name}")
        return TopicModel.random(
            self._counted(np.zeros(len(self.vocabulary), np.int64)), self.settings
        )

    def _updated(self, model: TopicModel, training_set: TrainingSet) -> TopicModel:
        batch_counts = training_set.term_counts()
        total_counts = model.vocabulary["term_count"].to_numpy() + batch_counts
        # First distribute the new tokens randomly across topics, as when initializing any fit. This gives previously
        # unseen terms some weight in every topic.
        batch_weights = (
            TopicModel.random(self._counted(batch_counts), self.settings).weights
            - INIT_WEIGHT
        )
        initial_model = replace(
            model,
            vocabulary=self._counted(total_counts),
            weights=model.weights + batch_weights,
        )
        with continue_fit(
            training_set,
            initial_model,
            ONLINE,
            schedule=Schedule(corpus_share=batch_counts.sum() / total_counts.sum()),
        ) as fit:
            updated_model = fit.run_to(self.settings.iterations)
        return replace(
            updated_model, iterations=model.iterations + updated_model.iterations
        )

    def _counted(self, counts: np.ndarray) -> pa.Table:
        return self.vocabulary.append_column("term_count", pa.array(counts))


def _label_reviews(reviews: DataFrame, model: Model) -> DataFrame:
    topic_mix = when(col("tokens") > 0, col("mix"))
    return infer_topic_mixes(reviews, model).select(
        "review_id",
        "tokens",
        dominant_topic(topic_mix).alias("topic"),
        array_max(topic_mix).alias("top_share"),
    )
