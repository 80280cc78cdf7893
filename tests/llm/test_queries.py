"""End-to-end tests for the queries and the corpus pipeline on a full data directory."""

import hashlib
import html
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.rows import make_edge_case_rows, generate_words, table
from tests.llm.test_bpe import tiktoken_ids
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_pii import spans_by_definition
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_suffix_tree import ReferenceSuffixTree
from tests.llm.test_tables import list_materialized_tables
from tests.tables import assert_rows_equal, read_rows
from topicloom.llm import queries
from topicloom.llm.pii_patterns import PII_TYPES
from topicloom.sources.tables import write_table


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(tiny) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(tiny, "documents")}


def test_personal_data_spans(spark, tiny, texts):
    def summarize_spans(text: str) -> tuple:
        spans = spans_by_definition(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *([span[0] for span in spans].count(kind) for kind in PII_TYPES),
            sha256(serialized),
            serialized,
        )

    assert_rows_equal(
        queries.personal_data_spans(spark, tiny),
        [(doc_id, *summarize_spans(text)) for doc_id, text in texts.items()],
    )


def test_bpe_round_trip(spark, tiny, texts):
    ids_per_doc = tiktoken_ids(
        queries.load_multilingual_vocabulary(spark), texts.values()
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in zip(texts, ids_per_doc)
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, tiny), expected)


def test_suffix_tree_scores(spark, tiny, texts):
    unigram = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if fold(doc_id) != 1], depth=0
    )
    scores_df = queries.suffix_tree_scores(spark, tiny)
    expected = [
        (doc_id, fold(doc_id) == 1, unigram.n_tokens, *unigram.figures(text)[:3])
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        scores_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        expected,
    )
    assert (
        sum(row.score - row.base_score for row in scores_df.collect() if row.held_out)
        > 0
    )


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (fold(row.doc_id) == 0) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos = outcomes.count((1, 1))
    assert true_pos >= 0.9 * (true_pos + outcomes.count((0, 1))) and true_pos >= 0.9 * (
        true_pos + outcomes.count((1, 0))
    )


def test_benchmark_leaks(spark, small):
    items = read_rows(small, "benchmark")
    expected = [
        (
            row["doc_id"],
            [
                item["item_id"]
                for item in items
                if item["text"].upper() in row["text"].upper()
            ],
        )
        for row in read_rows(small, "documents")
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, small).select("doc_id", "item_ids"), expected
    )


def test_warc_round_trip(spark, tiny):
    expected = [
        (row["page_id"], len(row["html"].encode()), sha256(row["html"]))
        for row in read_rows(tiny, "pages")
    ]
    assert_rows_equal(
        queries.warc_round_trip(spark, tiny).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_page_main_text(spark, small):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_rows(small, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_rows_equal(queries.page_main_text(spark, small), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tiny, texts, tmp_path):
    tables_before = list_materialized_tables(spark)
    result = corpus_pipeline.run(spark, tiny, str(tmp_path))
    assert list_materialized_tables(spark) == tables_before
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, masked = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )

    passing_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not reference_quality_counts(text)[-1]
    }
    high_quality_ids, low_quality_ids = (
        {row["doc_id"] for row in read_rows(tiny, "labels") if row["quality"] == label}
        for label in (1, 0)
    )
    assert (
        passing_ids & high_quality_ids
        <= filtered.keys()
        <= passing_ids - low_quality_ids
    )
    canonical_ids = {
        doc_id
        for doc_id, *_, is_canonical in brute_force_groups(filtered.items(), 80)
        if is_canonical
    }
    assert deduplicated.keys() == canonical_ids < filtered.keys()
    benchmark_texts = [row["text"] for row in read_rows(tiny, "benchmark")]
    expected_decontaminated = {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert decontaminated == expected_decontaminated != deduplicated
    assert all(
        (masked[doc_id] != text) == bool(spans_by_definition(text))
        for doc_id, text in decontaminated.items()
    )
    assert masked != decontaminated and not any(
        map(spans_by_definition, masked.values())
    )
    ids_per_doc = tiktoken_ids(
        queries.load_multilingual_vocabulary(spark), masked.values()
    )
    assert_rows_equal(
        result.filter("round_trip").select("doc_id", "token_ids"),
        zip(masked, ids_per_doc),
    )


def test_all_stages_handle_edge_case_rows(spark, tiny, tmp_path):
    text = " ".join(generate_words("sound", 50))
    docs = table(
        spark,
        "documents",
        [*make_edge_case_rows(), (20, text), (20, text)],
        clashing=["digest", "key", "token_ids"],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, tiny), str(tmp_path), name)
    assert_rows_equal(docs.select("doc_id", "lang", "round_trip"), [(20, None, True)])
