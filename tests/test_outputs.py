"""Tests for job outputs on disk (quarantined records, merged tables and exports) and their behavior on reruns."""

from pathlib import Path

import pytest

from tests.awkward_rows import EDGE_CASE_TABLES, REVIEWS
from tests.tables import assert_rows_equal, read_rows
from topicloom.plans import corpus_reports, loading, topic_reports
from topicloom.sources import files, keyed_table
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.review_json import parse_lines, read_export
from topicloom.sources.tables import records_to_df


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_invalid_review_lines_are_quarantined_verbatim(spark, awkward, tmp_path):
    statuses = {
        row.line_id: row.status
        for row in loading.read_review_json(spark, awkward, str(tmp_path)).collect()
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/outcome=quarantined")
    expected = [
        (*row, statuses[row[0]])
        for row in EDGE_CASE_TABLES["review_lines"]
        if statuses[row[0]] != "ok"
    ]
    assert_rows_equal(
        quarantined_df.select("line_id", "file_name", "line", "status"), expected
    )


def test_malformed_stats_lines_are_quarantined(spark, data_with, tmp_path):
    data_dir = data_with(stats_files=[(7, "1G", "runid,k\n1,5\n\n  \n2\nx,5\r\n")])
    assert loading.read_stats_csv(spark, data_dir, str(tmp_path)).count() == 1
    expected = [(7, 5, "1G", "2", "wrong_cell_count"), (7, 6, "1G", "x,5", "bad_runid")]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_parameter_files_without_runs_are_reported(spark, awkward, tmp_path):
    files_with_runs = {
        row.file_name
        for row in loading.load_param_grid(spark, awkward, str(tmp_path)).collect()
    }
    validation_results = loading.validate_param_files(spark, awkward).collect()
    expected = [
        row[:2] for row in validation_results if row.file_name not in files_with_runs
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/files_without_runs"), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.upsert_reviews, "review_lines"),
        (loading.upsert_run_stats, "stats_files"),
    ],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, tiny, data_with, tmp_path, job, table
):
    changes = sorted(read_rows(tiny, table), key=lambda row: next(iter(row.values())))
    midpoint = len(changes) // 2
    for batch in (changes[midpoint:], changes[:midpoint], changes[::2]):
        merged_df = job(spark, data_with(**{table: batch}), str(tmp_path))
    assert_rows_equal(merged_df, map(tuple, job(spark, tiny).collect()))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), "key", "key string, value int")


def make_key_value_df(spark, **values):
    return records_to_df(
        spark,
        ({"key": key, "value": value} for key, value in values.items()),
        "key string, value int",
    )


def test_keyed_table_keeps_latest_rows_across_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    expected = {}
    assert_rows_equal(table.read(), [])
    for updates in [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"c": None},
        {"d": 4},
        {},
        {"a": 6},
    ]:
        table.upsert(make_key_value_df(spark, **updates))
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    assert files.read_json(spark, f"{tmp_path}/_current.json") == [3, 4, 5]


def test_small_upserts_do_not_rewrite_base_layer(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    expected = {f"key{i}": 0 for i in range(20)}
    for updates in [dict(expected), {"key1": 1}, {"key1": 2, "new": 2}, {"key3": 3}]:
        table.upsert(make_key_value_df(spark, **updates))
        expected |= updates
    assert_rows_equal(table.read(), expected.items())
    assert files.read_json(spark, f"{tmp_path}/_current.json") == [0, 3]


def test_uncommitted_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    table.upsert(make_key_value_df(spark, a=1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_json", lambda *args: None)
        table.upsert(make_key_value_df(spark, a=2, b=2))
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(make_key_value_df(spark, c=3))
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_reexporting_one_corpus_overwrites_only_its_partition(spark, awkward, tmp_path):
    all_rows = loading.export_run_stats_csv(spark, awkward, str(tmp_path)).collect()
    files_before = list_part_files(tmp_path)
    assert_rows_equal(
        loading.export_run_stats_csv(spark, awkward, str(tmp_path), corpus="2G"),
        map(tuple, all_rows),
        0,
    )
    assert {path.parent.name for path in files_before ^ list_part_files(tmp_path)} == {
        "for_corpus=2G"
    }
    assert all(
        path.read_text().startswith("run_id,corpus,")
        for path in list_part_files(tmp_path)
    )


def test_describe_topics_for_one_model_overwrites_only_its_partition(
    spark, tiny, tmp_path
):
    all_rows = topic_reports.describe_topics(
        spark, tiny, str(tmp_path), single_file=True
    ).collect()
    files_before = list_part_files(tmp_path)
    assert len(files_before) == 3
    assert_rows_equal(
        topic_reports.describe_topics(spark, tiny, str(tmp_path), model="em_20"),
        map(tuple, all_rows),
    )
    assert {path.parent.name for path in files_before ^ list_part_files(tmp_path)} == {
        "model=em_20"
    }


def test_write_corpus_sizes_preserves_text_and_overwrites_on_rerun(
    spark, awkward, data_with, tmp_path
):
    corpus_reports.write_corpus_sizes(spark, awkward, str(tmp_path))
    largest_corpus_df = parse_lines(
        read_export(spark, f"{tmp_path}/sizes/size=5")
    ).select("review_id", "text")
    assert_rows_equal(
        largest_corpus_df,
        [(row["review_id"], row["text"]) for row in EDGE_CASE_TABLES["reviews"]],
    )
    rerun_df = corpus_reports.write_corpus_sizes(
        spark, data_with(reviews=REVIEWS[:1]), str(tmp_path)
    )
    assert max(row.documents for row in rerun_df.collect()) == 1


def test_json_file_is_fully_overwritten_and_readable_after_manual_edit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_PIECE_BYTES", 3)
    path = tmp_path / "folder" / "value.json"
    assert files.read_json(spark, str(path)) is None
    files.write_json(spark, str(path), {"first": 1})
    files.write_json(spark, str(path), [2])
    assert files.read_json(spark, str(path)) == [2] and list(path.parent.iterdir()) == [
        path
    ]
    path.write_text("3")
    assert files.read_json(spark, str(path)) == 3
