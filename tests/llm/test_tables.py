"""Tests for the lifetime and cleanup of intermediate tables."""

from pathlib import Path

import pytest

from tests.llm.rows import documents
from tests.tables import assert_rows_equal
from topicloom.cluster import get_shared_dir
from topicloom.llm.near_duplicates import find_near_duplicate_groups
from topicloom.llm.tables import store, temporary_tables


def list_materialized_tables(spark) -> set[Path]:
    return {marker.parent for marker in Path(get_shared_dir(spark)).rglob("_SUCCESS")}


def test_temporary_tables_cleans_up_only_its_own_scope_even_on_error(spark):
    tables_before = list_materialized_tables(spark)
    df = spark.range(3)
    with pytest.raises(InterruptedError), temporary_tables(spark):
        outer_df = store(df, "outer")
        with temporary_tables(spark):
            store(outer_df, "inner")
        store(outer_df, "later")
        assert {
            path.name for path in list_materialized_tables(spark) - tables_before
        } == {"outer", "later"}
        raise InterruptedError
    store(df, "lasting")
    assert [path.name for path in list_materialized_tables(spark) ^ tables_before] == [
        "lasting"
    ]


def test_near_duplicate_search_cleans_up_intermediate_tables(spark):
    tables_before = list_materialized_tables(spark)
    groups_df = find_near_duplicate_groups(
        documents(spark, ["one two", "One  two", "three"])
    )
    assert [path.name for path in list_materialized_tables(spark) ^ tables_before] == [
        "groups"
    ]
    assert_rows_equal(groups_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 1, 2, True)])
