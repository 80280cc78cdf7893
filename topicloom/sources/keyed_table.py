"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite each time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from topicloom.cluster import broadcast_if_small, materialize
from topicloom.sources import files

# Once a table has MAX_LAYERS layers, the next upsert compacts the delta layers into one. The base is included only if
# the deltas reach COMPACTION_THRESHOLD of its row count, which bounds write amplification.
MAX_LAYERS = 16
COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A base layer plus delta layers, one directory each. Newer rows replace older rows with the same key.

    The manifest ``_current.json`` lists the active layers and is replaced last, so an interrupted write has no effect.
    Only one job may write at a time. Cleanup of unreferenced layers is left to the owner's retention policy, since a
    reader may still be using them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str) -> None:
        self.key = key
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return bool(self._layers())

    def read(self) -> DataFrame:
        return self._combined(self._layers())

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys must be unique within ``rows``.

        Streams pass their batch ID as ``version``. A version that is already committed is not written again.
        """
        layers = self._layers()
        latest_version = layers[-1] if layers else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # A stateful stream commits its state only after the batch has been fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if len(layers) >= MAX_LAYERS:
            rows = materialize(rows)
            compact_from = int(
                self._scan(layers[1:]).count()
                < COMPACTION_THRESHOLD * self._scan(layers[:1]).count()
            )
            rows = self._overlay(
                self._combined(layers[compact_from:]), rows.select(self.key), rows
            )
            layers = layers[:compact_from]
        rows.write.parquet(self._folder(version), mode="overwrite")
        files.write_json(self._spark, f"{self._path}/_current.json", [*layers, version])

    def _combined(self, layers: list[int]) -> DataFrame:
        if not layers:
            return self._spark.createDataFrame([], self._schema)
        base_df = self._scan(layers[:1]).drop("layer")
        if len(layers) == 1:
            return base_df
        delta_df = self._scan(layers[1:])
        latest_df = delta_df.groupBy(self.key).agg(
            max_by(struct(*base_df.columns), "layer").alias("row")
        )
        return self._overlay(
            base_df,
            delta_df.select(self.key),
            delta_df if len(layers) == 2 else latest_df.select("row.*"),
        )

    def _overlay(
        self, base_df: DataFrame, keys_df: DataFrame, delta_df: DataFrame
    ) -> DataFrame:
        unchanged_df = base_df.join(broadcast_if_small(keys_df), self.key, "left_anti")
        return delta_df.select(*base_df.columns).unionByName(unchanged_df)

    def _layers(self) -> list[int]:
        return files.read_json(self._spark, f"{self._path}/_current.json") or []

    def _folder(self, layer: int) -> str:
        return f"{self._path}/layer={layer}"

    def _scan(self, layers: list[int]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("layer", "long")
        )
        return reader.option("basePath", self._path).parquet(*map(self._folder, layers))
