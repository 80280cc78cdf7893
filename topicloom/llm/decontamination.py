"""Detect benchmark contamination in training documents using BM25 retrieval and exact n-gram overlap.

Benchmark items are indexed in segments short enough to fit entirely within a passage, and every passage of every
document is used as a query. Each retrieved item is verified by matching the n-grams of its question and answer against
the words around the passage, so documents that only share its vocabulary are not flagged. Matching ignores case and
punctuation. Documents are not shuffled.

A verbatim match may contribute an arbitrarily small fraction of a segment's score, so items are also retrieved by
n-gram hash.

Large benchmarks are indexed in shards on the executors, all weighted by global collection statistics. Shards are
broadcast and searched one at a time, so neither memory usage nor the result depends on the number of shards.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    xxhash64,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.slabs import (
    lookup_sorted,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique,
)
from topicloom.llm.tables import (
    null_to_empty,
    row_key,
    store,
    new_table_path,
    temporary_tables,
    exclude_keys,
)
from topicloom.llm.wand import CollectionStats, Index
from topicloom.llm.words import Words, lookup_word_indices, tokenize_alphanumeric
from topicloom.sources.tables import write_table

SEGMENT_WORDS = 32
# Number of words between passage starts. Consecutive passages overlap by one segment.
PASSAGE_STRIDE = 64
# Target size of the item text per index shard. Larger benchmarks use several shards, each with a pass over the documents.
INDEX_BYTES = 16 << 20
# Serialized indexes are stored in rows of this size to keep Parquet reader batches small.
_PIECE_BYTES = 4 << 10
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LEAK_COLUMNS_DDL = (
    "item_id bigint, bm25_share double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Overlap counts the item's words covered by n-grams of length ``run_words`` that also occur in the document.

    A passage must reach ``min_bm25_share`` of a segment's self-score. The overlap must then cover ``min_overlap`` of
    the whole item, or ``min_part_overlap`` of its question or answer, and be at least ``min_words`` words. Shorter
    items must match in full. Items with fewer than ``run_words`` words could match by chance and are never reported.
    A match of ``verbatim_words`` consecutive words is always a leak, regardless of score or item length.
    """

    min_bm25_share: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8
    min_words: int = 10
    verbatim_words: int = 13


class _BenchmarkItems(NamedTuple):
    ids: pa.Array
    vocabulary: pa.Array
    terms: (
        np.ndarray
    )  # Term IDs of each item's question followed by its answer, concatenated across items.
    offsets: np.ndarray
    question_words: np.ndarray
    item_of_segment: np.ndarray
    run_hashes: (
        np.ndarray
    )  # Hashes of all n-grams of length verbatim_words, in ascending order.
    run_segments: np.ndarray  # Segment in which each hashed n-gram starts.


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` and return item_id, question and answer.

    If the text has multiple sentences, the last one is the answer.
    """
    text = null_to_empty("text")
    question = coalesce(
        nullif(regexp_extract(text, r"(?s)^(.*(?:[.?!]\s|\n))\s*+\S", 1), lit("")), text
    )
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per match between ``docs`` (doc_id, text) and ``items`` (item_id, question, answer).

    The output has ``key`` (doc_id and a hash of the text), item_id, bm25_share, question_overlap and answer_overlap.
    The overlap of an empty question or answer is null. Null texts, questions and answers are treated as empty, and
    null IDs are preserved. Items are deduplicated, long texts and items are not truncated, and thresholds are
    inclusive. Other columns are ignored. The result is empty if either input is empty.
    """
    qa_columns = (null_to_empty(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("long"), *qa_columns).distinct()
    texts = docs.select(row_key("text").alias("key"), "text")
    spark, shard_leaks = docs.sparkSession, []
    output_path = new_table_path(spark)
    with temporary_tables(spark):
        total_bytes = (
            items.agg(
                F.sum(octet_length("question") + octet_length("answer") + 8)
            ).first()[0]
            or 0
        )
        if not total_bytes:
            return spark.createDataFrame([], _leak_schema(texts))
        n_shards = math.ceil(total_bytes / index_bytes)
        sharded_items = store(
            items.withColumn("share", pmod(xxhash64(*items.columns), lit(n_shards))),
            "items",
        )
        indexes = write_table(
            _build_index_shards(sharded_items, rule),
            new_table_path(spark),
            "indexes",
            "share",
        )
        for (shard_id,) in sharded_items.select("share").distinct().collect():
            index_broadcast = _broadcast_index(indexes.filter(col("share") == shard_id))
            try:
                shard_leaks.append(
                    write_table(
                        _search_index(texts, index_broadcast, rule),
                        output_path,
                        f"leaks_{shard_id}",
                    )
                )
            finally:
                index_broadcast.destroy()
    return reduce(DataFrame.union, shard_leaks)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return doc_id, a contaminated flag, the matched item_ids and their maximum overlaps for each row of ``docs``."""
    leaks = (
        find_leaks(docs, items, rule)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(
                F.max(name).alias(name)
                for name in ("question_overlap", "answer_overlap")
            ),
        )
    )
    joined = docs.select(row_key("text").alias("key")).join(
        broadcast_if_small(store(leaks, "leaks")), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(
            coalesce(name, lit(0.0)).alias(name)
            for name in ("question_overlap", "answer_overlap")
        ),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    return exclude_keys(
        docs,
        row_key("text"),
        store(find_leaks(docs, items, rule).select("key").distinct(), "leaks"),
    )


def _build_index_shards(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Build and pickle each shard's index, as rows of ``share`` (shard ID), ``place`` (offset) and ``piece`` (bytes)."""

    def count_terms(table: pa.Table) -> pa.Table:
        shard, terms, segments = _segment_items(table, rule)
        doc_freqs = np.bincount(
            sorted_unique(terms << 32 | segments) >> 32, minlength=len(shard.vocabulary)
        )
        # The empty term is a sentinel counted in every segment, so its row carries the totals.
        return pa.table(
            {
                "share": pa.repeat(table["share"][0], len(doc_freqs) + 1),
                "term": pa.concat_arrays(
                    [shard.vocabulary.cast(pa.string()), pa.array([""])]
                ),
                "n_holding": np.append(doc_freqs, len(shard.item_of_segment)),
                "n_words": np.append(np.zeros_like(doc_freqs), len(terms)),
            }
        )

    term_counts = items.groupBy("share").applyInArrow(
        count_terms, "share bigint, term string, n_holding bigint, n_words bigint"
    )
    term_counts = store(term_counts, "share_terms")
    totals = term_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("n_holding", "n_words"))
    )
    _, n_segments, n_words = totals.filter(col("term") == "").first()
    frequencies = term_counts.select("share", "term").join(
        totals.drop("n_words"), "term"
    )

    def build_index(table: pa.Table, term_stats: pa.Table) -> pa.Table:
        shard, terms, segments = _segment_items(table, rule)
        doc_freqs = term_stats["n_holding"].to_numpy()[
            lookup_word_indices(term_stats["term"].combine_chunks(), shard.vocabulary)
        ]
        collection_stats = CollectionStats(n_segments, n_words, doc_freqs)
        index = Index.of(
            terms,
            segments,
            len(shard.vocabulary),
            len(shard.item_of_segment),
            collection_stats,
        )
        pickled = pickle.dumps([tuple(shard), tuple(index)], pickle.HIGHEST_PROTOCOL)
        offsets = np.arange(0, len(pickled), _PIECE_BYTES)
        buffers = [
            None,
            pa.py_buffer(np.append(offsets, len(pickled))),
            pa.py_buffer(pickled),
        ]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets), buffers).cast(
            pa.binary()
        )
        return pa.table(
            {
                "share": pa.repeat(table["share"][0], len(offsets)),
                "place": offsets,
                "piece": chunks,
            }
        )

    shards = items.groupBy("share").cogroup(frequencies.groupBy("share"))
    return shards.applyInArrow(build_index, "share bigint, place bigint, piece binary")


def _broadcast_index(chunks: DataFrame) -> Broadcast:
    sorted_chunks = chunks.select("place", "piece").toArrow().sort_by("place")
    return chunks.sparkSession.sparkContext.broadcast(
        pickle.loads(b"".join(sorted_chunks["piece"].to_pylist()))
    )


def _leak_schema(texts: DataFrame) -> str:
    return f"key {texts.schema['key'].dataType.simpleString()}, {_LEAK_COLUMNS_DDL}"


def _search_index(
    texts: DataFrame, index_broadcast: Broadcast, rule: LeakRule
) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> list:
        items = _BenchmarkItems(*index_broadcast.value[0])
        index = Index(*index_broadcast.value[1])
        rows, item_indices, *metrics = (
            list(zip(*_iter_leaks(batch["text"], items, index, rule), strict=True))
            or [[]] * 5
        )
        return [
            batch["key"].take(np.array(rows, int)),
            items.ids.take(np.array(item_indices, int)),
            *metrics,
        ]

    return map_chunks(texts, "text", search_batch, _leak_schema(texts))


def _segment_items(
    table: pa.Table, rule: LeakRule
) -> tuple[_BenchmarkItems, np.ndarray, np.ndarray]:
    """Tokenize and segment one shard. Return its items and the term ID and segment ID of every word to index."""
    table = table.select(["item_id", "question", "answer"]).sort_by("item_id")
    ids, questions, answers = (column.combine_chunks() for column in table.columns)
    words = tokenize_alphanumeric(pc.binary_join_element_wise(questions, answers, " "))
    encoded = words.values.dictionary_encode()
    terms = encoded.indices.to_numpy().astype(np.int64)
    item_of_word = words.rows
    n_segments = -(-words.lengths // SEGMENT_WORDS)
    positions = np.arange(len(terms)) - words.offsets[item_of_word]
    segments = (
        lengths_to_offsets(n_segments)[item_of_word]
        + positions * n_segments[item_of_word] // words.lengths[item_of_word]
    )
    item_of_segment = np.repeat(np.arange(len(ids)), n_segments)

    question_lengths = tokenize_alphanumeric(questions).lengths
    item_of_part, starts, lengths = _find_short_parts(
        words, question_lengths, rule.min_words
    )
    indexed_terms = np.append(terms, terms[concat_ranges(starts, lengths)])
    segments = np.append(
        segments, len(item_of_segment) + np.repeat(np.arange(len(lengths)), lengths)
    )
    item_of_segment = np.append(item_of_segment, item_of_part)

    ngram_starts, hashes = _hash_ngrams(terms, item_of_word, rule.verbatim_words)
    order = hashes.argsort()
    ngram_index = hashes[order], segments[ngram_starts[order]]
    items = _BenchmarkItems(
        ids,
        encoded.dictionary,
        terms,
        words.offsets,
        question_lengths,
        item_of_segment,
        *ngram_index,
    )
    return items, indexed_terms, segments


def _find_short_parts(
    words: Words, question_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, start and length of each question or answer that needs its own segment.

    These parts are long enough to count as a leak, but may be too small a fraction of their segment to be retrieved.
    """
    item_indices = np.tile(np.arange(len(question_lengths)), 2)
    starts = np.append(words.offsets[:-1], words.offsets[:-1] + question_lengths)
    lengths = np.append(question_lengths, words.lengths - question_lengths)
    is_short = (lengths >= min_words) & (
        lengths < np.minimum(words.lengths[item_indices], SEGMENT_WORDS)
    )
    return item_indices[is_short], starts[is_short], lengths[is_short]


def _hash_ngrams(
    terms: np.ndarray, rows: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of every n-gram that stays within one row and has no out-of-vocabulary terms."""
    oov_cumsum = lengths_to_offsets(terms < 0)
    starts = np.flatnonzero(oov_cumsum[ngram_size:] == oov_cumsum[:-ngram_size])
    starts = starts[rows[starts] == rows[starts + ngram_size - 1]]
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(ngram_size):
        hashes = hashes * _HASH_BASE + terms[starts + shift].astype(np.uint64)
    return starts, hashes


def _find_shared_ngram_pairs(
    words: Words,
    terms: np.ndarray,
    passage_offsets: np.ndarray,
    items: _BenchmarkItems,
    ngram_size: int,
) -> np.ndarray:
    """Return ``passage << 32 | segment`` for each passage and segment in which n-grams with the same hash start."""
    rows = words.rows
    starts, hashes = _hash_ngrams(terms, rows, ngram_size)
    is_shared = lookup_sorted(items.run_hashes, hashes) >= 0
    starts, hashes = starts[is_shared], hashes[is_shared]
    passages = (
        passage_offsets[rows[starts]]
        + (starts - words.offsets[rows[starts]]) // PASSAGE_STRIDE
    )
    lower_bounds, upper_bounds = (
        items.run_hashes.searchsorted(hashes, side).tolist()
        for side in ("left", "right")
    )
    hits = set(zip(passages.tolist(), lower_bounds, upper_bounds, strict=True))
    pairs = (
        passage << 32 | sorted_unique(items.run_segments[lower:upper])
        for passage, lower, upper in hits
    )
    return sorted_unique(np.concatenate([passages[:0], *pairs]))


def _iter_leaks(
    texts: pa.Array, items: _BenchmarkItems, index: Index, rule: LeakRule
) -> Iterator[tuple]:
    """Yield the row index, item index and best-match metrics for each item found in each text."""
    words = tokenize_alphanumeric(texts)
    terms = lookup_word_indices(items.vocabulary, words.values)
    n_passages = -(-words.lengths // PASSAGE_STRIDE)
    passage_offsets = lengths_to_offsets(n_passages)

    in_vocab_indices = np.flatnonzero(terms >= 0)
    row = words.rows[in_vocab_indices]
    passage, position = np.divmod(in_vocab_indices - words.offsets[row], PASSAGE_STRIDE)
    pairs = (passage_offsets[row] + passage) << 32 | terms[in_vocab_indices]
    in_overlap = (passage > 0) & (position < SEGMENT_WORDS)
    pairs = sorted_unique(np.concatenate([pairs, pairs[in_overlap] - (1 << 32)]))

    def iter_candidates() -> Iterator[tuple[int, int, float, bool]]:
        for hit in index.search(pairs >> 32, pairs & 0xFFFFFFFF, rule.min_bm25_share):
            yield *hit, True
        for hit in _find_shared_ngram_pairs(
            words, terms, passage_offsets, items, rule.verbatim_words
        ).tolist():
            query, segment = divmod(hit, 1 << 32)
            query_terms = (
                pairs[slice(*pairs.searchsorted([query << 32, (query + 1) << 32]))]
                & 0xFFFFFFFF
            )
            yield query, segment, index.score(query_terms, segment), False

    best_matches: dict[tuple[int, int], tuple] = {}
    row_of_passage = np.repeat(np.arange(len(texts)), n_passages)
    for query, segment, score, is_bm25_hit in iter_candidates():
        row = int(row_of_passage[query])
        item_idx = int(items.item_of_segment[segment])
        item_terms = items.terms[items.offsets[item_idx] : items.offsets[item_idx + 1]]
        start = (query - passage_offsets[row]) * PASSAGE_STRIDE
        margin = 2 * len(item_terms) + SEGMENT_WORDS
        text_terms = terms[words.offsets[row] : words.offsets[row + 1]]
        context = text_terms[max(start - margin, 0) : start + PASSAGE_STRIDE + margin]
        overlap_mask = _ngram_overlap_mask(
            item_terms.tolist(), context.tolist(), rule.run_words
        )
        part_masks = np.split(overlap_mask, [items.question_words[item_idx]])
        is_leak = (
            _is_leak(overlap_mask, part_masks, rule)
            if is_bm25_hit
            else _has_common_ngram(item_terms, context, rule.verbatim_words)
        )
        if (
            is_leak
            and (overlap_mask.sum(), score)
            > best_matches.get((row, item_idx), (0, 0))[:2]
        ):
            best_matches[row, item_idx] = (
                overlap_mask.sum(),
                score,
                *(mask.mean() if len(mask) else None for mask in part_masks),
            )
    return ((*pair, *metrics[1:]) for pair, metrics in best_matches.items())


def _ngram_overlap_mask(
    item_terms: list[int], text_terms: list[int], ngram_size: int
) -> np.ndarray:
    """Return a mask of the item's words that are covered by an n-gram also present in the text."""

    def iter_ngrams(terms: list[int]) -> Iterator[tuple]:
        return zip(*(terms[shift:] for shift in range(ngram_size)), strict=False)

    text_ngrams = set(iter_ngrams(text_terms))
    overlap_mask = np.zeros(len(item_terms), bool)
    for start, ngram in enumerate(iter_ngrams(item_terms)):
        if ngram in text_ngrams:
            overlap_mask[start : start + ngram_size] = True
    return overlap_mask


def _has_common_ngram(
    item_terms: np.ndarray, text_terms: np.ndarray, ngram_size: int
) -> bool:
    return _ngram_overlap_mask(
        item_terms.tolist(), text_terms.tolist(), ngram_size
    ).any()


def _is_leak(
    overlap_mask: np.ndarray, part_masks: list[np.ndarray], rule: LeakRule
) -> bool:
    if overlap_mask.sum() >= max(
        min(rule.min_words, len(overlap_mask)), rule.min_overlap * len(overlap_mask)
    ):
        return True
    return any(
        mask.sum() >= max(rule.min_words, rule.min_part_overlap * len(mask))
        for mask in part_masks
    )
