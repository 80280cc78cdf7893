"""Synthetic corpus with known topics: each document samples words from one topic vocabulary, plus one noise word."""

import json
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topicloom.fitting import TrainingSet
from topicloom.functions.buckets import assign_mini_batch
from topicloom.functions.text import tokens
from topicloom.operators.vocabulary import fit_vocabulary
from topicloom.sources.tables import records_to_df

TOPIC_VOCABULARIES = [
    [f"{topic}{i}" for i in range(12)] for topic in ("fruit", "tool", "bird")
]


def generate_reviews(count: int = 300) -> list[dict]:
    rng = random.Random(7)
    all_words = [word for vocabulary in TOPIC_VOCABULARIES for word in vocabulary]
    texts = (
        rng.choices(
            TOPIC_VOCABULARIES[i % len(TOPIC_VOCABULARIES)], k=rng.randint(10, 40)
        )
        + [rng.choice(all_words)]
        for i in range(count)
    )
    return [
        {"review_id": f"planted-{i}", "text": " ".join(words)}
        for i, words in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    reviews_df = records_to_df(spark, rows, "review_id string, text string")
    return reviews_df.select(
        assign_mini_batch().alias("batch"), tokens().alias("terms")
    )


def build_training_set(documents: DataFrame) -> TrainingSet:
    return TrainingSet.encode(documents, fit_vocabulary(documents))


def write_job_inputs(input_dir: Path, *runs: dict) -> tuple[str, str]:
    """Write an export with two empty documents and two malformed lines, and a parameter file for ``runs``."""
    rows = [
        *generate_reviews(),
        {"review_id": "no-text"},
        {"review_id": "no-terms", "text": "They were there"},
    ]
    lines = [*map(json.dumps, rows), '{"review_id": "cut', '{"text": "no id"}']
    if not (input_dir / "reviews.json").exists():
        (input_dir / "reviews.json").write_text("\n".join(lines))
    defaults = {"alpha": "1.5", "beta": "1.1", "k": "3", "iterations": "2"}
    run_configs = [
        defaults | {"runid": run_id} | run for run_id, run in enumerate(runs, 1)
    ]
    (input_dir / "params.json").write_text(json.dumps({"params": run_configs}))
    return str(input_dir / "reviews.json"), str(input_dir / "params.json")


def assert_topics_recovered(top_words: list[list[str]]) -> None:
    """Assert that each top-word list is a subset of one topic vocabulary and each topic is matched exactly once."""
    matched_topics = [
        [set(words) <= set(vocabulary) for vocabulary in TOPIC_VOCABULARIES].index(True)
        for words in top_words
    ]
    assert sorted(matched_topics) == list(range(len(TOPIC_VOCABULARIES)))
