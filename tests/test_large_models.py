"""Tests that jobs using a saved model return the same rows when the model is too large to broadcast."""

import pytest

from tests.tables import assert_rows_equal
from topicloom import cluster, sharded_model
from topicloom.operators.inference import infer_topic_mixes
from topicloom.plans.inputs import load_saved_model
from topicloom.streaming import topics


def lower_broadcast_limit(spark, data_dir: str, monkeypatch) -> None:
    """Lower the broadcast limit so that the vocabulary fits but the smallest model's weights do not."""
    monkeypatch.setattr(
        cluster,
        "MAX_ARRAY_BROADCAST_BYTES",
        load_saved_model(spark, data_dir, "em_10").weights.nbytes - 1,
    )
    monkeypatch.setattr(sharded_model, "BLOCK_NUMBERS", 100)


def test_large_model_loads_sharded_and_scores_empty_texts(
    spark, tiny, tmp_path, monkeypatch
):
    load_saved_model(spark, tiny, "em_10").save(spark, str(tmp_path))
    lower_broadcast_limit(spark, tiny, monkeypatch)
    model = sharded_model.load_model(spark, str(tmp_path))
    assert isinstance(model, sharded_model.ShardedModel)
    texts_df = spark.createDataFrame([(None,), ("",)], "text string")
    assert_rows_equal(infer_topic_mixes(texts_df, model), [(0, [0.1] * 10, 0.0)] * 2)
    assert_rows_equal(infer_topic_mixes(texts_df.limit(0), model), [])
