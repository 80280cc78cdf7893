"""Feature preparation for every topic job: turn raw export lines into a stored vocabulary and count vectors."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.fitting import TrainingSet
from topicloom.functions.buckets import TRAIN, assign_mini_batch
from topicloom.operators.splits import with_random_split, with_hash_split
from topicloom.operators.terms import TermRule
from topicloom.operators.vectors import VECTOR_FIELDS, build_count_vectors
from topicloom.operators.vocabulary import build_vocabulary, collect_vocabulary
from topicloom.sources.review_json import ACCEPTED, parse_lines, with_outcome
from topicloom.sources.tables import write_table


@dataclass(frozen=True, eq=False)
class Features:
    """The training vocabulary and the document vectors: line_id, review_id, split, term_indices, term_counts."""

    vocabulary: pa.Table
    vectors: DataFrame

    @classmethod
    def prepare(
        cls,
        lines: DataFrame,
        rule: TermRule,
        output_dir: str,
        split_seed: int | None = None,
    ) -> "Features":
        """Write the tables ``lines``, ``vocabulary`` and ``vectors``. The raw text is read and tokenized once.

        Invalid lines are written to ``lines/outcome=quarantined``. The train/test split uses the hash of review_id, or
        is random if ``split_seed`` is given.
        """
        stored = write_table(
            rule.terms(with_outcome(parse_lines(lines))),
            output_dir,
            "lines",
            partition_by="outcome",
        )
        documents = stored.filter(col("outcome") == ACCEPTED).select(
            "line_id", "review_id", "terms"
        )
        documents = (
            with_hash_split(documents)
            if split_seed is None
            else with_random_split(documents, split_seed)
        )
        ranked_terms = build_vocabulary(documents.filter(col("split") == TRAIN))
        vocabulary = collect_vocabulary(
            write_table(ranked_terms, output_dir, "vocabulary")
        )
        vectors = write_table(
            build_count_vectors(documents, vocabulary),
            output_dir,
            "vectors",
            partition_by="split",
        )
        return cls(vocabulary, vectors)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "Features":
        """Load the features that ``prepare`` wrote to ``output_dir``."""
        reader = spark.read.schema(
            f"line_id bigint, review_id string, split string, {VECTOR_FIELDS}"
        )
        vocabulary = collect_vocabulary(spark.read.parquet(f"{output_dir}/vocabulary"))
        return cls(vocabulary, reader.parquet(f"{output_dir}/vectors"))

    def training_set(self) -> TrainingSet:
        if not len(self.vocabulary):
            raise ValueError(
                "no train document has any terms; see the quarantined lines"
            )
        train_vectors = self.vectors.filter(col("split") == TRAIN)
        return TrainingSet(
            train_vectors.withColumn("batch", assign_mini_batch()), self.vocabulary
        )
