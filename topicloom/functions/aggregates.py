"""Aggregation helpers shared across operators."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def aggregate_per_key_value(
    df: DataFrame,
    key_col: str,
    key_values: Iterable[Any],
    build_aggs: Callable[[Any], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per key value, with the aggregates from ``build_aggs(value)`` computed over all of ``df``.

    Unlike ``groupBy``, groups may overlap, and empty groups still produce a row.
    """
    row_structs = (
        struct(
            lit(value).alias(key_col),
            *(agg_expr.alias(name) for name, agg_expr in build_aggs(value).items())
        )
        for value in key_values
    )
    return df.agg(array(*row_structs).alias("rows")).select(inline("rows"))
