"""CSV I/O for run statistics: per-job files, legacy files with schema drift, and the published export."""

import csv
import io
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    size,
    split,
    trim,
    when,
)

from topicloom.functions.parsing import parse_double, parse_integer, abs_or_null
from topicloom.sources import files
from topicloom.sources.tables import SCHEMAS, write_table

# Header names of the columns to parse. Both perplexities are on a log scale. testloglikelihood is excluded because
# older builds populated it with the test perplexity.
HEADER_NAMES = (
    "runid",
    "optimizer",
    "alpha",
    "beta",
    "k",
    "iterations",
    "vocablength",
    "executiontime",
    "executiontimeinseconds",
    "trainloglikelihood",
    "trainperplexity",
    "testperplexity",
)
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_stats_file(
    spark: SparkSession, path: str, records: Sequence[Mapping[str, Any]]
) -> None:
    """Write the records of one sweep or study, one per fit, as a single CSV file with a header.

    List values are written to a single cell, separated by spaces.
    """
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, fieldnames=list(records[0]), lineterminator="\n")
    writer.writeheader()
    for record in records:
        list_cells = {
            name: " ".join(map(str, value))
            for name, value in record.items()
            if isinstance(value, list)
        }
        writer.writerow({**record, **list_cells})
    files.write_bytes(spark, path, buffer.getvalue().encode())


def load_records(stats_files: DataFrame, output_dir: str) -> DataFrame:
    """Parse statistics files (file_id, corpus, content) into typed records, regardless of column order.

    A data line is valid if it has as many cells as its header and an integer runid. Other non-blank data lines are
    written to the ``quarantine`` table.
    """
    lines = _parse_data_lines(stats_files)
    reject_reason = when(size("cells") != col("width"), "wrong_cell_count").when(
        parse_integer(_get_cell("runid"), "bigint").isNull(), "bad_runid"
    )
    flagged_df = lines.select(
        "file_id", "line_no", "corpus", "line", reject_reason.alias("fault")
    )
    write_table(
        flagged_df.filter(col("fault").isNotNull() & col("line").rlike(r"\S")),
        output_dir,
        "quarantine",
    )

    fit_seconds = coalesce(
        *(
            parse_integer(_get_cell(name), "bigint")
            for name in ("executiontime", "executiontimeinseconds")
        )
    )
    return lines.filter(reject_reason.isNull()).select(
        "file_id",
        "line_no",
        "corpus",
        parse_integer(_get_cell("runid"), "bigint").alias("run_id"),
        nullif(_get_cell("optimizer"), lit("")).alias("optimizer"),
        parse_double(_get_cell("alpha")).alias("alpha"),
        parse_double(_get_cell("beta")).alias("beta"),
        parse_integer(_get_cell("k")).alias("k"),
        parse_integer(_get_cell("iterations")).alias("iterations"),
        parse_integer(_get_cell("vocablength")).alias("vocab_size"),
        abs_or_null(fit_seconds).alias("fit_seconds"),
        parse_double(_get_cell("trainloglikelihood")).alias("train_log_likelihood"),
        parse_double(_get_cell("trainperplexity")).alias("train_log_perplexity"),
        parse_double(_get_cell("testperplexity")).alias("test_log_perplexity"),
    )


def export_runs(runs: DataFrame, output_dir: str) -> None:
    """Export runs as CSV partitioned by corpus, overwriting only the partitions present in ``runs``."""
    writer = runs.withColumn("for_corpus", col("corpus")).write.partitionBy(
        "for_corpus"
    )
    writer.options(partitionOverwriteMode="dynamic", **_LOSSLESS_CSV).csv(
        f"{output_dir}/run_stats", mode="overwrite"
    )


def read_exported_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["run_stats"] + ", for_corpus string").options(
        multiLine=True, **_LOSSLESS_CSV
    )
    return reader.csv(f"{output_dir}/run_stats").drop("for_corpus")


def _parse_data_lines(stats_files: DataFrame) -> DataFrame:
    """Return each data line with its cells, the header's ``width`` and the positions of known columns (``places``)."""
    header = col("header")
    with_header_df = stats_files.withColumn(
        "header", _cells(split("content", r"\r?\n", 2)[0])
    ).withColumns(
        {
            "width": size(header),
            "places": array(*(array_position(header, name) for name in HEADER_NAMES)),
        }
    )
    lines = with_header_df.select(
        "file_id",
        "corpus",
        "width",
        "places",
        posexplode(split("content", r"\r?\n")).alias("position", "line"),
    )
    return lines.filter(col("position") > 0).withColumns(
        {"line_no": col("position") + 1, "cells": _cells("line")}
    )


def _cells(line: Column | str) -> Column:
    return split(trim(line), " *, *")


def _get_cell(name: str) -> Column:
    return get("cells", (col("places")[HEADER_NAMES.index(name)] - 1).cast("int"))
