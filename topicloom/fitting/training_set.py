"""Training count vectors, materialized once in the layout that each optimizer reads."""

import math
from collections.abc import Callable, Hashable, Iterable
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)

from topicloom.cluster import get_shared_dir
from topicloom.fitting.slabs import SLAB_WRITE_OPTIONS, load_and_cache_slabs, pack_slabs
from topicloom.functions.aggregates import total
from topicloom.functions.text import ASCII_TOKEN_PATTERN
from topicloom.operators.vectors import build_count_vectors
from topicloom.settings import EM, MINI_BATCHES
from topicloom.sources.files import UniqueDirectory
from topicloom.sources.tables import write_table

# A cell is a distinct (document, term) pair. On each iteration, every task loads the model and returns statistics of
# the same size, so it needs enough cells to amortize that overhead, but few enough to cache as a single block.
MIN_TASK_CELLS = 125_000
MAX_TASK_CELLS = 32_000_000
# A term is rare if its token count is at most this fraction of the number of documents per task.
RARE_TERM_SHARE = 0.01


class TrainingSet:
    """Stored count vectors (batch, term_indices, term_counts) with their vocabulary.

    Empty documents are counted and filtered out. The rest are distributed evenly across ``tasks`` partitions, or
    ``batch_tasks`` partitions per mini-batch. Partitioning ignores document keys, so a heavily duplicated review cannot
    cause skew. Use this class as a context manager to delete its tables on exit.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        vocabulary: pa.Table,
        folder: UniqueDirectory | None = None,
    ) -> None:
        columns = ["batch", "term_indices", "term_counts"]
        num_terms = size("term_indices")
        self.spark = vectors_df.sparkSession
        self.vocabulary = vocabulary
        self.vectors = vectors_df.filter(num_terms > 0).select(*columns)
        self.documents, self.empty_documents, self.cells, self.checksum = (
            vectors_df.agg(
                count_if(num_terms > 0),
                count_if(num_terms == 0),
                total(num_terms),
                total(F.hash(*columns) % (1 << 20)),
            ).collect()[0]
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        self.tasks = task_count(self.cells, num_cores)
        self.batch_tasks = max(min(self.tasks, num_cores), self.tasks // MINI_BATCHES)
        self._folder = folder or UniqueDirectory(
            self.spark, get_shared_dir(self.spark), "training"
        )
        self.folder = self._folder.path
        self._dealt: dict[Hashable, RDD] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if "slabs" in vars(self):
            self.slabs.unpersist()
        while self._dealt:
            self._dealt.popitem()[1].cleanShuffleDependencies()
        self._folder.remove()

    @classmethod
    def encode(
        cls,
        documents: DataFrame,
        vocabulary: pa.Table,
        pattern: str = ASCII_TOKEN_PATTERN,
    ) -> "TrainingSet":
        """Vectorize documents that have a ``text`` or ``terms`` column and a mini-batch ID in ``batch``."""
        folder = UniqueDirectory(
            documents.sparkSession, get_shared_dir(documents.sparkSession), "training"
        )
        vectors_df = write_table(
            build_count_vectors(documents, vocabulary, pattern), folder.path, "counts"
        )
        return cls(vectors_df, vocabulary, folder)

    @cached_property
    def slabs(self) -> DataFrame:
        """Documents packed into cached slabs for EM, which scans the full corpus on every iteration."""
        path = f"{self.folder}/slabs"
        pack_slabs(self._dealt_by_rare_terms()).write.options(
            **SLAB_WRITE_OPTIONS
        ).parquet(path)
        slabs_df = load_and_cache_slabs(self.spark, path, self.tasks, self.cells)
        slabs_df.count()
        return slabs_df

    @cached_property
    def mini_batches(self) -> DataFrame:
        """Vectors partitioned by ``batch``, so each online optimizer update reads only its own partition."""
        repartitioned_df = self.vectors.repartition(self.batch_tasks)
        return write_table(
            repartitioned_df, self.folder, "vectors", partition_by="batch"
        )

    def lay_out(self, optimizers: Iterable[str]) -> list[DataFrame]:
        """Eagerly materialize the layouts for these optimizers, so the cost is excluded from fit timings."""
        return [
            self.slabs if optimizer == EM else self.mini_batches
            for optimizer in optimizers
        ]

    def dealt_once(self, layout_key: Hashable, shuffle_fn: Callable[[], RDD]) -> RDD:
        """Return the RDD from ``shuffle_fn``, memoized by ``layout_key`` so later fits reuse its shuffle files."""
        if layout_key not in self._dealt:
            self._dealt[layout_key] = shuffle_fn()
        return self._dealt[layout_key]

    def term_counts(self) -> np.ndarray:
        """Return the token count of each vocabulary term across the training documents."""
        term_ids, token_counts = self._tokens_by_term().toArrow().columns
        counts = np.zeros(len(self.vocabulary), np.int64)
        counts[term_ids.to_numpy()] = token_counts.to_numpy()
        return counts

    def _tokens_by_term(self) -> DataFrame:
        exploded_df = self.vectors.select(
            inline(arrays_zip("term_indices", "term_counts")).alias("term", "count")
        )
        return exploded_df.groupBy("term").agg(F.sum("count").alias("tokens"))

    def _dealt_by_rare_terms(self) -> DataFrame:
        """Repartition the vectors into ``tasks`` partitions, co-locating them by their rarest non-singleton term.

        EM exchanges a term's weights between all tasks that contain it, so keeping a rare term in one task minimizes
        traffic, and its low frequency prevents skew. Documents without a rare term are distributed round-robin.
        """
        vectors_df = self.vectors.drop("batch")
        max_rare_count = RARE_TERM_SHARE * self.documents / self.tasks
        if max_rare_count < 2:
            return vectors_df.repartition(self.tasks)
        max_id_exprs = [
            F.max(when(col("tokens") > bound, col("term")).otherwise(-1))
            for bound in (max_rare_count, 1)
        ]
        max_common_id, max_repeated_id = (
            self._tokens_by_term().agg(*max_id_exprs).collect()[0]
        )
        rare_terms = F.filter(
            "term_indices",
            lambda term: term.between(max_common_id + 1, max_repeated_id),
        )
        round_robin_index = (
            monotonically_increasing_id() % (1 << 33) + spark_partition_id()
        )
        partition_id = (
            coalesce(array_max(rare_terms), round_robin_index) % self.tasks
        ).cast("int")
        return (
            vectors_df.withColumn("task", partition_id)
            .repartitionById(self.tasks, "task")
            .drop("task")
        )


def task_count(cells: int, num_cores: int) -> int:
    """Return the number of tasks per iteration: a few for a small corpus, a multiple of the cores for a large one."""
    num_waves = math.ceil(cells / (num_cores * MAX_TASK_CELLS))
    return max(2, min(math.ceil(cells / MIN_TASK_CELLS), num_cores * num_waves))
