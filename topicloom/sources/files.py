"""I/O helpers for small files (markers, settings, parameter files) on any file system that Spark can access."""

import hashlib
import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

# Transfer content to and from the JVM in chunks of this size, so that a large model uses little JVM memory.
_PIECE_BYTES = 4 << 20


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every executor and in non-Spark libraries."""
    return _resolve_fs_and_path(spark, path)[1].toUri().toString()


def mounted(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if it is on a remote store that only Spark may be able to read."""
    uri = _resolve_fs_and_path(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names in ``folder`` that start with ``prefix``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    names = (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if name.startswith(prefix))


def compute_listing_digest(spark: SparkSession, pattern: str) -> str:
    """Hash the path, size and modification time of each matching file or directory, to detect input changes."""
    fs, hadoop_path = _resolve_fs_and_path(spark, pattern)
    entries = sorted(
        (
            entry.getPath().toString(),
            fs.getContentSummary(entry.getPath()).getLength(),
            entry.getModificationTime(),
        )
        for entry in fs.globStatus(hadoop_path) or []
    )
    return hashlib.sha256(repr(entries).encode()).hexdigest()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the file's content, or None if the file doesn't exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_PIECE_BYTES), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        for offset in range(0, len(content), _PIECE_BYTES):
            stream.write(content[offset : offset + _PIECE_BYTES])
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        hadoop_path.toUri(), fs.getConf()
    ).rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return None if the file doesn't exist."""
    content = read_bytes(spark, path)
    return None if content is None else json.loads(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, (json.dumps(value, indent=2) + "\n").encode())


class UniqueDirectory:
    """A uniquely named directory. Its creator can safely delete it, since it cannot contain anyone else's files."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Skip checksum sidecar files, which would make a local file unreadable after a manual edit.
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
