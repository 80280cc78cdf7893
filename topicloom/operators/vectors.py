"""Encode documents as term count vectors over a vocabulary."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, concat_ws, inline
from pyspark.sql.types import StructType

from topicloom.cluster import broadcast_array, map_batches
from topicloom.functions.bags import Bags, Occurrences
from topicloom.functions.text import ASCII_TOKEN_PATTERN, tokens

# A document's content is its ``text`` (all tokens are used), its ``terms`` in text order, or its count vector.
CONTENT_COLUMNS = ("text", "terms", "term_indices", "term_counts")
VECTOR_FIELDS = "term_indices array<int>, term_counts array<int>"


class Encoder:
    """Encodes the terms of Arrow batches using a broadcast vocabulary to avoid a shuffle."""

    def __init__(self, spark: SparkSession, vocabulary: pa.Table) -> None:
        self._terms = broadcast_array(spark, vocabulary["term"].combine_chunks())

    def occurrences(self, terms: pa.ListArray) -> Occurrences:
        return Occurrences.look_up(terms, self._terms.value)

    def bags(self, batch: pa.RecordBatch) -> Bags:
        if "term_indices" in batch.schema.names:
            return Bags.from_arrow(batch["term_indices"], batch["term_counts"])
        return self.occurrences(get_batch_terms(batch)).bags()


def get_batch_terms(batch: pa.RecordBatch) -> pa.ListArray:
    return (
        batch["terms"]
        if "terms" in batch.schema.names
        else pc.split_pattern(batch["text"], " ")
    )


def map_document_content(
    documents: DataFrame,
    fields: str | StructType,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    pattern: str = ASCII_TOKEN_PATTERN,
) -> DataFrame:
    """Replace the content columns with ``fields``, computed by applying ``batch_fn`` to each Arrow batch.

    ``text`` is tokenized with ``pattern`` and sent to Python as one string, which is much cheaper than an array.
    """
    passthrough = documents.drop(*CONTENT_COLUMNS).schema
    schema = StructType(
        passthrough.fields
        + (StructType.fromDDL(fields) if isinstance(fields, str) else fields).fields
    )
    passthrough_names = passthrough.names
    output_names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *batch_fn(batch)],
                names=output_names,
            )

    if "text" in documents.columns:
        documents = documents.withColumn(
            "text", concat_ws(" ", tokens("text", pattern))
        )
    return map_batches(documents, transform_batches, schema)


def build_count_vectors(
    documents: DataFrame, vocabulary: pa.Table, pattern: str = ASCII_TOKEN_PATTERN
) -> DataFrame:
    """Replace the content with ascending ``term_indices`` and aligned ``term_counts``. Unknown terms are ignored.

    The indices are row positions in ``vocabulary``, which equal its term_index if that is contiguous from 0.
    """
    encoder = Encoder(documents.sparkSession, vocabulary)
    return map_document_content(
        documents, VECTOR_FIELDS, lambda batch: encoder.bags(batch).to_arrow(), pattern
    )


def count_document_terms(
    documents: DataFrame, vocabulary: pa.Table, key: str = "review_id"
) -> DataFrame:
    """Return the count vectors in long format: key, term_index, n. Duplicate documents are counted once.

    Deduplication runs on the compact vectors before exploding, so neither text nor individual terms are shuffled.
    """
    encoder = Encoder(documents.sparkSession, vocabulary)
    indices = broadcast_array(
        documents.sparkSession, vocabulary["term_index"].to_numpy()
    )

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        bags = encoder.bags(batch)
        return Bags(bags.offsets, indices.value[bags.terms], bags.counts).to_arrow()

    vectors = map_document_content(
        documents, "term_index array<int>, n array<int>", encode
    )
    return vectors.distinct().select(key, inline(arrays_zip("term_index", "n")))
