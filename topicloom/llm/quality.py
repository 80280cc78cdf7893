"""Quality filtering with adaptive thresholds per language and source. Uses only built-in Spark functions.

Signals are computed for every text in a single pass and summarised in KLL quantile sketches per language and source.
Merging these gives language-level and corpus-level sketches, which serve as fallbacks for small groups. A document is
rejected when one of its signals is an outlier within its group, so a clean source loses no documents, and source code
is not held to the symbol thresholds of prose.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.tables import null_to_empty, row_key, store, exclude_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Thresholds for the base rules, which apply to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SKETCH_SIZE = 2048  # Exact up to this many documents; beyond that, the rank error is within about 0.15%.
TAIL_QUANTILE = 0.25
# Ratios are noisy for short texts, so smooth them towards the group median with a pseudo-count of this many words.
TYPICAL_WORDS = 10
_SALT_BUCKETS = 64


class Signal(NamedTuple):
    """A ratio of two counts. ``slack`` is a fixed tolerance, needed as most texts in a group may have the same value."""

    count: str
    per: str
    slack: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", slack=1.0, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", slack=0.1),
    "capitals": Signal("n_capitals", "word_chars", slack=0.15),
    "punctuation": Signal("n_punctuation", "word_chars", slack=0.08),
    "stutter": Signal("n_doubled_words", "n_words", slack=0.2),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", slack=0.35),
}


def assess_quality(
    docs: DataFrame, outlier_factor: float = 6.0, min_group_docs: int = 100
) -> DataFrame:
    """Compute quality metrics for ``docs`` (doc_id, text, lang, source) and evaluate the quality rules.

    Returns doc_id, lang, source, the ``COUNT_COLUMNS``, base_failed, failed_rules (names from ``SIGNALS``), kept, and
    the row identifier ``key``. Each threshold is offset from the group median by ``outlier_factor`` times the distance
    to the quartile on that side, plus the signal's slack. Documents that fail the base rules do not affect thresholds.

    Each input row produces one output row, including duplicates and null ids. A null text has no words and fails the
    base rules. A null language or source forms a regular group. Thresholds are inclusive. Texts are not truncated,
    other columns are ignored, and empty input produces an empty result.
    """
    metrics = store(measure(docs), "quality_signals")
    thresholds = store(
        compute_adaptive_thresholds(
            sketch_signals(metrics), outlier_factor, min_group_docs
        ),
        "quality_thresholds",
    )
    # Salt the join key to avoid skew from a dominant source when there are too many groups to broadcast.
    salted_thresholds = thresholds.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    with_thresholds = metrics.withColumn(
        "salt", pmod(F.hash("key"), lit(_SALT_BUCKETS))
    ).join(broadcast_if_small(salted_thresholds), ["group", "salt"], "left")
    failed_rules = array_compact(
        array(*(when(_is_outlier(name), lit(name)) for name in SIGNALS))
    )
    is_kept = ~col("base_failed") & (size(failed_rules) == 0)
    return with_thresholds.select(
        "key.doc_id",
        "group.*",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        failed_rules.alias("failed_rules"),
        "key"
    )


def filter_by_quality(
    docs: DataFrame, outlier_factor: float = 6.0, min_group_docs: int = 100
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, preserving all columns."""
    rejected_keys = (
        assess_quality(docs, outlier_factor, min_group_docs)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return exclude_keys(docs, _doc_key(), store(rejected_keys, "rejected"))


def measure(docs: DataFrame) -> DataFrame:
    """Compute each row's key, group and the counts used by the rules. No shuffle; O(n log n) for a text of n words."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = docs.select(
        _doc_key().alias("key"),
        struct("lang", "source").alias("group"),
        null_to_empty("text").alias("text"),
    )
    df = _with_non_inlined_column(
        df, "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    df = _with_window_hashes(df)
    df = _with_non_inlined_column(
        df, "sorted_windows", _sorted_if_any_repeats(col("windows"))
    )
    df = _with_non_inlined_column(
        df, "repeat_starts", _repeated_window_starts(col("sorted_windows"))
    )
    df = _with_non_inlined_column(
        df, "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_punctuation": regexp_count(text, lit(r"\p{P}")),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i + 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
    }
    df = df.select(
        "key",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Aggregate each group's documents that pass the base rules into n_docs and one quantile sketch per signal.

    Sketches from several batches can be stored and passed to ``compute_adaptive_thresholds`` together.
    """
    is_valid = ~col("base_failed")
    sketches = (
        kll_sketch_agg_double(when(is_valid, _signal_value(name)), SKETCH_SIZE).alias(
            name
        )
        for name in SIGNALS
    )
    return metrics.groupBy("group").agg(count_if(is_valid).alias("n_docs"), *sketches)


def compute_adaptive_thresholds(
    sketches: DataFrame, outlier_factor: float, min_group_docs: int
) -> DataFrame:
    """Compute each group's low and high signal thresholds (``limits``) at the finest level with enough documents."""
    sketches = store(sketches, "quality_sketches")
    levels = {
        "source": col("group"),
        "language": struct("group.lang"),
        "corpus": col("group").isNotNull(),
    }
    merge_aggs = [
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in SIGNALS
    ]
    limits = struct(
        *(_signal_thresholds(name, outlier_factor).alias(name) for name in SIGNALS)
    )

    def join_level_thresholds(groups: DataFrame, level: str) -> DataFrame:
        merged = sketches.groupBy(levels[level].alias("scope")).agg(
            F.sum("n_docs").alias("n_docs"), *merge_aggs
        )
        eligible = merged.filter(
            col("n_docs") >= (1 if level == "corpus" else min_group_docs)
        )
        level_thresholds = eligible.select("scope", limits.alias(level))
        return groups.withColumn("scope", levels[level]).join(
            level_thresholds, "scope", "left"
        )

    groups = reduce(join_level_thresholds, levels, sketches.select("group").distinct())
    return groups.select("group", coalesce(*levels).alias("limits"))


def _doc_key() -> Column:
    return row_key("text", to_json(struct("lang", "source")))


def _signal_value(name: str) -> Column:
    return try_divide(SIGNALS[name].count, SIGNALS[name].per)


def _signal_thresholds(name: str, outlier_factor: float) -> Column:
    signal = SIGNALS[name]
    q1, median, q3 = (
        kll_sketch_get_quantile_double(name, lit(rank))
        for rank in (TAIL_QUANTILE, 0.5, 1 - TAIL_QUANTILE)
    )
    low = (
        median - outlier_factor * (median - q1) - signal.slack
        if signal.two_sided
        else lit(0.0)
    )
    high = median + outlier_factor * (q3 - median) + signal.slack
    return struct(low.alias("low"), median.alias("median"), high.alias("high"))


def _is_outlier(name: str) -> Column:
    limits = col("limits")[name]
    doc_weight = col("n_words") / (col("n_words") + TYPICAL_WORDS)
    return ~(
        doc_weight * _signal_value(name) + (1 - doc_weight) * limits["median"]
    ).between(limits["low"], limits["high"])


def _with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column evaluated once per row. Spark may inline a regular column into a lambda and run it per element."""
    return df.withColumn(name, explode(array(expr)))


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add a 64-bit hash per word window. Doubling the width three times is 3x faster than concatenating eight words."""
    hashes, width = col("words"), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        shifted = F.slice(hashes, step + 1, size(hashes))
        combined = zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))
        df = _with_non_inlined_column(df, "windows", combined)
        hashes = col("windows")
        width = width + step
    return _with_non_inlined_column(
        df,
        "windows",
        F.slice(hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))),
    )


def _sorted_if_any_repeats(windows: Column) -> Column:
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed)
    ).otherwise(array())


def _repeated_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(sorted_windows, i - 1)["window"], get(sorted_windows, i + 1)["window"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, clipping each at the next start to avoid double counting."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
