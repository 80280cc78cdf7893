"""Term counts and ranked vocabularies. Documents are rows with an array ``terms``."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    posexplode,
    row_number,
)

from topicloom.cluster import materialize, scratch_folder
from topicloom.settings import VOCABULARY_LIMIT
from topicloom.sources.tables import write_table

# Above this many distinct terms, prefilter by term count before ranking.
MAX_RANKED_TERMS = 4_000_000
# Maximum size of a vocabulary held in memory for encoding documents.
MAX_VOCABULARY_TERMS = 4_000_000


def explode_terms(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per term occurrence: ``columns`` and ``term``."""
    # A plain explode makes Spark add a filter on the array's size, which would tokenize every text a second time.
    return documents.select(*columns, explode_outer("terms").alias("term")).filter(
        col("term").isNotNull()
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each term. Returns term and term_count."""
    return explode_terms(documents).groupBy("term").agg(count("*").alias("term_count"))


def count_term_frequencies(documents: DataFrame) -> DataFrame:
    """Compute term_count and doc_freq for each term of a batch or streaming DataFrame.

    Each document emits its terms and then its distinct terms, so both are plain counts that are partially aggregated
    before the shuffle, and no document id has to be shuffled.
    """
    exploded = documents.withColumn("length", F.size("terms")).select(
        "length",
        posexplode(concat("terms", array_distinct("terms"))).alias("position", "term"),
    )
    is_occurrence = col("position") < col("length")
    return exploded.groupBy("term").agg(
        count_if(is_occurrence).alias("term_count"),
        count_if(~is_occurrence).alias("doc_freq"),
    )


def rank_terms(
    counts: DataFrame, limit: int = VOCABULARY_LIMIT, start_index: int = 0
) -> DataFrame:
    """Return the top ``limit`` terms with a ``term_index``, ordered by term_count descending with ties in byte order.

    Each task emits only its local top terms, and the window processes at most ``limit`` rows. ``counts`` is read
    more than once, so it should be materialized.
    """
    if counts.count() > MAX_RANKED_TERMS:
        counts = counts.filter(col("term_count") >= _find_cutoff_count(counts, limit))
    order = [desc("term_count"), asc("term")]
    rank = row_number().over(Window.orderBy(*order))
    return (
        counts.orderBy(*order)
        .limit(limit)
        .select((rank + (start_index - 1)).alias("term_index"), "*")
    )


def build_vocabulary(
    documents: DataFrame,
    limit: int = VOCABULARY_LIMIT,
    min_doc_freq: int = 1,
    max_doc_freq: int | None = None,
) -> DataFrame:
    """Build a vocabulary of term_index, term, term_count, doc_freq. The doc_freq bounds apply before the size limit."""
    counts = count_term_frequencies(documents).filter(col("doc_freq") >= min_doc_freq)
    if max_doc_freq is not None:
        counts = counts.filter(col("doc_freq") <= max_doc_freq)
    return rank_terms(materialize(counts), limit)


def fit_vocabulary(documents: DataFrame, limit: int = VOCABULARY_LIMIT) -> pa.Table:
    """Fit and collect the vocabulary used to encode these documents for training: term_index, term, term_count."""
    with scratch_folder(documents.sparkSession, "vocabulary") as temp_dir:
        return collect_vocabulary(
            rank_terms(write_table(term_counts(documents), temp_dir, "counts"), limit)
        )


def extend_vocabulary(
    vocabulary: DataFrame, documents: DataFrame, limit: int = VOCABULARY_LIMIT
) -> DataFrame:
    """Append the documents' new terms to a saved vocabulary, most frequent first, preserving existing indices.

    Returns term_index, term, term_count (in these documents) and is_new.
    """
    vocabulary = vocabulary.select("term_index", "term")
    size, next_index = vocabulary.agg(
        count("*"), coalesce(F.max("term_index") + 1, lit(0))
    ).collect()[0]
    all_terms = materialize(
        term_counts(documents)
        .join(vocabulary, "term", "full")
        .fillna({"term_count": 0})
    )
    is_new = col("term_index").isNull()
    new_terms = rank_terms(
        all_terms.filter(is_new).drop("term_index"), max(limit - size, 0), next_index
    )
    existing_terms = all_terms.filter(~is_new).select(
        "term_index", "term", "term_count", lit(False).alias("is_new")
    )
    return existing_terms.unionByName(new_terms.withColumn("is_new", lit(True)))


def collect_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect a vocabulary to the driver, including any extra columns, sorted by term_index."""
    return collect_words(vocabulary).sort_by("term_index").combine_chunks()


def collect_words(words: DataFrame) -> pa.Table:
    """Collect a table with one row per word to the driver. If it is too large, raise ValueError rather than truncate."""
    table = words.limit(MAX_VOCABULARY_TERMS + 1).toArrow()
    if len(table) > MAX_VOCABULARY_TERMS:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY_TERMS} terms")
    return table


def _find_cutoff_count(counts: DataFrame, limit: int) -> int:
    """Find the lowest term_count among the top ``limit`` terms, using a histogram of the counts.

    The distinct counts sum to at most the number of tokens, so the histogram has under sqrt(2 * tokens) rows.
    """
    histogram = counts.groupBy("term_count").agg(count("*").alias("terms"))
    terms_above = F.sum("terms").over(Window.orderBy(desc("term_count"))) - col("terms")
    return (
        histogram.withColumn("above", terms_above)
        .filter(col("above") < limit)
        .agg(F.min("term_count"))
        .first()[0]
        or 0
    )
