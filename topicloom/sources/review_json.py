"""Read and write review exports: JSON Lines files of which only ``review_id`` and ``text`` are used.

Exports are handled as raw *lines* (line_id, file_name, line), so that an invalid line can be quarantined verbatim.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from topicloom.cluster import ensure_min_partitions
from topicloom.functions.parsing import parse_json_object
from topicloom.sources.tables import SCHEMAS, write_table

REVIEW_FIELDS = "review_id string, text string"
OK = "ok"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def read_export(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read JSON Lines files as raw lines.

    Plain exports get line IDs that are unique within this read. In a ``numbered`` export each record wraps one raw
    line together with its stable ``line_id`` and ``file_name``.
    """
    if numbered:
        return ensure_min_partitions(
            spark.read.schema(SCHEMAS["review_lines"]).json(path, mode="FAILFAST")
        )
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("line"),
    )
    return ensure_min_partitions(lines)


def write_export(lines: DataFrame, output_dir: str, numbered: bool = False) -> str:
    """Write stored lines in the format that ``read_export`` expects, and return the export directory."""
    path = f"{output_dir}/export"
    if numbered:
        lines.select("line_id", "file_name", "line").write.json(path, mode="overwrite")
    else:
        lines.select("line").write.mode("overwrite").text(path)
    return path


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (blank, malformed, no_id or ok) and, for ok lines, ``review_id`` and ``text``."""
    record = col("record")
    status = (
        when(coalesce("line", lit("")).rlike(r"\A[ \t]*\z"), "blank")
        .when(record.isNull(), "malformed")
        .when(record["review_id"].isNull(), "no_id")
        .otherwise(OK)
    )
    return lines.withColumn("record", parse_json_object("line", REVIEW_FIELDS)).select(
        *lines.columns,
        status.alias("status"),
        record["review_id"].alias("review_id"),
        when(record["review_id"].isNotNull(), record["text"]).alias("text"),
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Mark parsed lines as accepted or quarantined. Only quarantined rows keep their raw line."""
    is_valid = col("status") == OK
    return parsed_df.withColumns(
        {
            "outcome": when(is_valid, ACCEPTED).otherwise(QUARANTINED),
            "line": when(~is_valid, col("line")),
        }
    )


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse and write the lines in one pass, and return the full stored table.

    Valid documents go to ``lines/outcome=accepted``; the rest go to ``lines/outcome=quarantined`` with their file name,
    raw line and status.
    """
    return write_table(
        with_outcome(parse_lines(lines)), output_dir, "lines", partition_by="outcome"
    )


def load_documents(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines with ``load_lines``, and return the accepted documents: line_id, review_id, text."""
    return (
        load_lines(lines, output_dir)
        .filter(col("outcome") == ACCEPTED)
        .select("line_id", "review_id", "text")
    )
