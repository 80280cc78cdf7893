"""Tests for quality counts against a reference implementation, and for per-source thresholds."""

import random
import re
from collections import Counter

from tests.llm.rows import (
    documents,
    make_edge_case_rows,
    generate_words,
    table,
    tokenize_words,
)
from tests.tables import assert_rows_equal
from topicloom.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    filter_by_quality,
    measure,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = tokenize_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "B# ", "\n", "\r\n"], k=length))
        for length in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a " * 8, "a " * 9, "ab c " * 4 + "a bc " * 4], 100),
    ]
    quality_df = assess_quality(
        table(spark, "documents", rows, clashing=["words", "key", "group", "kept"])
    )
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert quality_df.where("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_text(seed: object, word_template: str = "{}") -> str:
        return " ".join(map(word_template.format, generate_words(seed, 80)))

    inliers = [(make_text(seed), "en", "web") for seed in range(300)]
    inliers += [(make_text(seed, "${}"), "en", "code") for seed in range(30)]
    inliers += [(make_text(seed, "{}ungen"), "de", f"site{seed}") for seed in range(30)]
    inliers += [(make_text(seed), None, None) for seed in range(30)]
    outliers = [
        (make_text("symbols", "${}"), "en", "web"),
        (make_text("small source", "${}"), "en", "new"),
        (make_text("small language", "${}"), "fr", "web"),
        (make_text("long words", "{}ungen"), "en", "web"),
        (make_text("short words"), "de", "site1"),
        (make_text("shouting").upper(), None, None),
        (make_text("lines", "{0}{0}\nmenu\nok\n"), "en", "web"),
        (make_text("stutter", "{0} {0} {0}"), "en", "web"),
        (None, "en", "web"),
    ]
    rows = [(i % 100 or None, *row) for i, row in enumerate(inliers + outliers)]
    docs = table(spark, "documents", rows + rows[:1], clashing=["key", "kept"])
    filtered_df = filter_by_quality(docs, min_group_docs=30)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"),
        rows[: len(inliers)] + rows[:1],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(filter_by_quality(documents(spark, [])), [])


def test_measure_plan_has_no_python_udf_or_shuffle(spark, tiny):
    plan = (
        measure(spark.read.parquet(f"{tiny}/documents.parquet"))
        ._jdf.queryExecution()
        .simpleString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
