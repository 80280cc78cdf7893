"""Test that byte-level BPE token ids match tiktoken and decode to the original text."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, make_edge_case_rows, table
from tests.tables import assert_rows_equal
from topicloom.llm import bpe
from topicloom.llm.queries import load_multilingual_vocabulary
from topicloom.llm.rank_queue import RankQueue

BYTES = [bytes([byte]) for byte in range(256)]
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_multilingual_vocabulary(spark)


def tiktoken_ids(
    vocabulary: bpe.Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@deterministic_settings
@given(st.lists(st.integers(-1, 299_999)))
def test_rank_queue_pops_buckets_in_rank_order(ranks):
    queue, popped = RankQueue(300_000), []
    queue.push(np.array(ranks, int), np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(
        (rank, position) for position, rank in enumerate(ranks) if rank >= 0
    )


@deterministic_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=8),
    st.lists(st.text("aaab ", min_size=20), min_size=1),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    tokens_by_rank = BYTES + [token.encode() for token in tokens]
    vocabulary = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens_by_rank)}
    )
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == tiktoken_ids(
        vocabulary, texts
    )


def test_long_pre_tokens_and_unicode_match_tiktoken(vocabulary):
    rng = random.Random(1)
    characters = [
        chr(code)
        for code in (
            *range(0x530),
            *range(0x2000, 0x2070),
            0x1680,
            0x180E,
            0x3000,
            0xFEFF,
        )
    ]
    texts = [
        "".join(rng.choices("etaoin", k=30_000)),
        "=" * 20_001,
        " " * 5000,
        "<|endoftext|>",
    ]
    texts += [
        "".join(f"a{character}{character} {character}1" for character in characters)
    ]
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == tiktoken_ids(
        vocabulary, texts
    )


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    vocabulary = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(BYTES)}, kind
    )
    texts = ["".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))]
    assert np.array_equal(
        bpe.encode_texts(pa.array(texts), vocabulary).values,
        tiktoken_ids(vocabulary, texts)[0],
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    doc_ids, texts = zip(*make_edge_case_rows())
    docs = table(
        spark, "documents", make_edge_case_rows(), clashing=["token_ids", "decoded"]
    )
    encoded_df = bpe.encode(docs, vocabulary)
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids"),
        zip(doc_ids, tiktoken_ids(vocabulary, texts)),
    )
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        bpe.decode(encoded_df, vocabulary).select("doc_id", "decoded"), expected
    )
    assert_rows_equal(bpe.encode_and_decode(documents(spark, []), vocabulary), [])


def test_invalid_token_ids_decode_to_null(vocabulary):
    valid_id = int(vocabulary.byte_ids[ord("a")])
    token_ids = pa.array(
        [None, [], [valid_id, None], [-1], [10**6], [valid_id, valid_id]],
        pa.list_(pa.int32()),
    )
    assert bpe.decode_ids(token_ids, vocabulary).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"aa",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
