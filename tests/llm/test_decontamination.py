"""Test block-max WAND against exhaustive scoring, and leak detection on injected synthetic benchmark items."""

import numpy as np
import pytest

from tests.llm.rows import documents, make_edge_case_rows, generate_words, table
from tests.tables import assert_rows_equal
from topicloom.llm import wand
from topicloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)


def generate_sentence(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


QUESTIONS = [
    f"{generate_sentence(('question', index), 12 + 7 * index)}?" for index in range(30)
]
ANSWERS = [f"{generate_sentence(('answer', index), 3 + index)}." for index in range(30)]
ITEMS = [f"{question} {answer}" for question, answer in zip(QUESTIONS, ANSWERS)]


@pytest.fixture(scope="module")
def items(spark):
    edge_case_rows = [
        (0, ITEMS[0]),
        (90, None),
        (91, ""),
        (92, "one two"),
        (93, "这是一个没有空格的考试题目吗"),
    ]
    return split_items(
        table(
            spark,
            "benchmark",
            [*enumerate(ITEMS), *edge_case_rows],
            clashing=["question"],
        )
    )


@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.8, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "_CELLS", 2000)
    rng = np.random.default_rng(0)
    zipf_weights = 1 / np.arange(1, 81)
    term_freq = rng.poisson(2 * zipf_weights, (70, 80))
    query_mask = rng.random((200, 80)) < 6 * zipf_weights
    doc_freq = (term_freq > 0).sum(axis=0)
    doc_length = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1 + (70 - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / doc_length.mean()))
    )
    scores = query_mask @ weights.T / np.maximum(weights.sum(axis=1), 1e-9)

    entry_ids, term_ids = (
        indices.repeat(term_freq[term_freq > 0]) for indices in term_freq.nonzero()
    )
    hits = sorted(
        wand.Index.of(term_ids, entry_ids, 80, 70).search(
            *query_mask.nonzero(), threshold
        )
    )
    assert (
        hits
        and [list(hit[:2]) for hit in hits]
        == np.argwhere(scores >= threshold - 1e-9).tolist()
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold - 1e-9])


def test_finds_items_at_any_offset_with_single_or_sharded_index(spark, items):
    texts = [
        f"{generate_sentence(offset, offset)} {ITEMS[offset % 30]} {generate_sentence(-offset, 40)}"
        for offset in range(200)
    ]
    for index_bytes in (1 << 20, 8000):
        leaks_df = find_leaks(documents(spark, texts), items, index_bytes=index_bytes)
        actual_df = leaks_df.select(
            "key.doc_id", "item_id", "question_overlap", "answer_overlap"
        )
        assert_rows_equal(
            actual_df, [(offset, offset % 30, 1.0, 1.0) for offset in range(200)]
        )


def test_flags_modified_leaks_and_keeps_clean_documents(spark, items):
    edited_words = [
        word if index % 15 else "changed" for index, word in enumerate(ITEMS[9].split())
    ]
    contaminated_cases = {
        20: (ITEMS[3].upper().replace(" ", ",\n"), [3]),
        21: (" ".join(edited_words), [9]),
        22: (QUESTIONS[0], [0]),
        23: (ANSWERS[20], [20]),
        24: (f"{ITEMS[1]} {generate_sentence('long', 50_000)} {ITEMS[2]}", [1, 2]),
        25: ("前面的话，这是一个没有空格的考试题目吗？后面的话", [93]),
        3: (ITEMS[4], [4]),
        None: (ITEMS[5], [5]),
    }
    clean_rows = [
        *make_edge_case_rows(),
        (30, " ".join(sorted(ITEMS[6].split()))),
        (31, ANSWERS[2]),
        (32, QUESTIONS[20][:40]),
    ]
    rows = [
        *clean_rows,
        *((doc_id, text) for doc_id, (text, _) in contaminated_cases.items()),
    ]
    docs = table(spark, "documents", rows, clashing=["key", "item_id", "contaminated"])
    expected = [(doc_id, False, []) for doc_id, _ in clean_rows]
    expected += [
        (doc_id, True, item_ids) for doc_id, (_, item_ids) in contaminated_cases.items()
    ]
    assert_rows_equal(
        flag_contaminated(docs, items).select("doc_id", "contaminated", "item_ids"),
        expected,
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_finds_short_question_or_answer_leaked_from_long_item(spark):
    short_parts, long_parts = (
        [
            generate_sentence((min_words, extra), min_words + extra)
            for extra in range(24)
        ]
        for min_words in (10, 50)
    )
    rows = [
        (index, *[short_parts[index], long_parts[index]][:: 1 if index % 2 else -1])
        for index in range(24)
    ]
    items = spark.createDataFrame(
        rows, "item_id bigint, question string, answer string"
    )
    texts = [
        f"{generate_sentence(index, 3 * index)} {part} {generate_sentence('after', 40)}"
        for index, part in enumerate(short_parts)
    ]
    leaks_df = find_leaks(documents(spark, texts), items).select(
        "key.doc_id", "item_id", "question_overlap"
    )
    assert_rows_equal(
        leaks_df, [(index, index, float(index % 2)) for index in range(24)]
    )


def test_flags_every_13_gram_but_no_12_gram_of_long_item(spark):
    words = generate_words("long item", 300)
    rows = [(7, " ".join(words[:260]), " ".join(words[260:]))]
    items = spark.createDataFrame(
        rows, "item_id bigint, question string, answer string"
    )
    spans = [(start, length) for length in (13, 12) for start in range(301 - length)]
    texts = [
        " ".join(["x"] * start + words[start:][:length] + ["x"] * (start % 2))
        for start, length in spans
    ]
    texts += [" ".join(words[:7]), " ".join(words[7:14])]
    leaks_df = find_leaks(documents(spark, texts), items).filter(
        "bm25_share > 0 and bm25_share < 1"
    )
    assert_rows_equal(
        leaks_df.select("key.doc_id", "item_id"), [(start, 7) for start in range(288)]
    )


def test_partial_leaks_and_scores_are_independent_of_index_sharding(spark, items):
    edited_texts = [
        " ".join(
            word if index % 6 else "changed" for index, word in enumerate(item.split())
        )
        for item in ITEMS
    ]
    docs = documents(spark, edited_texts)
    single_index_leaks = find_leaks(docs, items).collect()
    assert len(single_index_leaks) > 20 and all(
        leak.bm25_share < 1 for leak in single_index_leaks
    )
    assert_rows_equal(
        find_leaks(docs, items, index_bytes=8000), map(tuple, single_index_leaks)
    )


def test_null_and_empty_items_match_nothing(spark, items):
    assert_rows_equal(
        find_leaks(
            documents(spark, ITEMS), items.filter("item_id in (90, 91)"), index_bytes=6
        ),
        [],
    )


def test_empty_tables_have_no_leaks(spark, items):
    assert_rows_equal(flag_contaminated(documents(spark, []), items), [])
    assert_rows_equal(find_leaks(documents(spark, ITEMS), items.limit(0)), [])
