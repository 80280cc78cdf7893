"""Tests for Python worker memory. Workers outlive their tasks, so worker count and retained memory should stay low."""

from types import SimpleNamespace

import pyarrow as pa

from tests.llm.rows import documents
from topicloom.llm import pii, slabs


def test_task_releases_unused_arrow_memory_on_completion(monkeypatch):
    release_calls = []
    pool = SimpleNamespace(release_unused=lambda: release_calls.append(True))
    monkeypatch.setattr(slabs, "map_batches", lambda df, func, schema: func)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool)
    task = slabs.map_chunks(None, "text", lambda chunk: [chunk["text"]], "text string")
    assert [
        len(batch) for batch in task(iter([pa.record_batch({"text": ["one", None]})]))
    ] == [2]
    assert len(release_calls) == 2


def test_pattern_labeling_needs_no_extra_python_worker(spark, capsys):
    pii.label_by_patterns(documents(spark, ["some words"])).explain()
    assert "MapInArrow" not in capsys.readouterr().out
