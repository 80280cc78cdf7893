"""Cluster utilities: session creation, shared storage, checkpointing and size-checked broadcasts."""

import gc
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.types import StructType

from topicloom.sources.files import UniqueDirectory

# Broadcast size limits for the small side of a join and for vocabulary or model arrays.
MAX_JOIN_BROADCAST_BYTES = 128 << 20
MAX_ARRAY_BROADCAST_BYTES = 512 << 20
# Maximum model size on the driver. Fitting, saving and broadcasting each need several copies of the model.
MAX_HELD_MODEL_BYTES = 64 << 20
# Task code alone stays below this many GC-tracked objects. A higher count means the worker has imported a library.
MAX_TASK_OBJECTS = 10_000


def build_session(
    name: str = "topicloom",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource settings and the default master come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(name).config(
        map=defaults | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. ``spark.checkpoint.dir`` is optional only in local mode.

    Local mode falls back to a session-scoped temporary directory, which Spark deletes when the session ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"{SparkFiles.getRootDirectory()}/shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_shared_dir(spark)}/topicloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary directory on shared storage and delete it on exit."""
    temp_dir = UniqueDirectory(spark, get_shared_dir(spark), purpose)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` and add a broadcast hint if it is within the limit; otherwise the join shuffles."""
    row_bytes = octet_length(to_json(struct("*")))
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return broadcast(df) if total_bytes <= MAX_JOIN_BROADCAST_BYTES else df


def fits_broadcast(weights: int) -> bool:
    """Return whether this many weights fit on the driver and can be broadcast. Larger models are sharded by term."""
    return 8 * weights <= MAX_HELD_MODEL_BYTES and fits_task(weights)


def fits_task(weights: int) -> bool:
    """Return whether this many weights fit in a single task's memory."""
    return 8 * weights <= MAX_ARRAY_BROADCAST_BYTES


def broadcast_array(
    spark: SparkSession, array: np.ndarray | pa.Array | pa.Table
) -> Broadcast:
    """Broadcast a vocabulary or a topic matrix. Its size depends on the settings, not on the corpus size."""
    if array.nbytes > MAX_ARRAY_BROADCAST_BYTES:
        raise ValueError(
            f"{array.nbytes >> 20} MiB is too much to broadcast; lower the vocabulary limit or k"
        )
    return spark.sparkContext.broadcast(array)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with reduced GC overhead, for jobs that run many short tasks."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_if_needed()
        return func(batches)

    return df.mapInArrow(wrapper, schema)


def map_partitions(
    rdd: RDD, func: Callable[[int, Iterable], Iterable], in_place: bool = False
) -> RDD:
    """Apply ``mapPartitionsWithIndex`` with reduced GC overhead. Set ``in_place`` to preserve the partitioner."""

    def wrapper(index: int, partition: Iterable) -> Iterable:
        _freeze_gc_if_needed()
        return func(index, partition)

    return rdd.mapPartitionsWithIndex(wrapper, preservesPartitioning=in_place)


class PrePickledFunction:
    """A function pickled once for reuse across stages, since its pickle includes all the code it calls."""

    def __init__(self, func: Callable) -> None:
        self._work = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: object) -> object:
        return self._work(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _freeze_gc_if_needed() -> None:
    # Spark's Python workers run GC after every task. That takes longer than a short task itself unless library objects
    # are frozen, including those from later imports. Avoid counting frozen objects, which would traverse them all.
    if len(gc.get_objects()) > MAX_TASK_OBJECTS:
        gc.freeze()
