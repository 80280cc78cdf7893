"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file, without a shuffle.

Each task splits a chunk of texts into pre-tokens and stores the distinct ones as linked lists of bytes. Adjacent pairs
that form a token are pushed to a ``RankQueue``. All occurrences of the lowest rank are merged at once, and the new
pairs are enqueued. Pre-tokens are never rescanned, so the cost per byte does not grow with pre-token length.
"""

import base64
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.rank_queue import RankQueue
from topicloom.llm.slabs import (
    derive_columns,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from topicloom.llm.words import lookup_word_indices
from topicloom.sources import files

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Caps the broadcast size at several times the largest published vocabulary.
MAX_TOKENS = 1 << 21
_NONE = -1
# A code point that Unicode will never assign.
_UNASSIGNED = "\uffff"


class Vocabulary(NamedTuple):
    """A BPE vocabulary. Token ids are ranks. ``pair_keys`` lists mergeable pairs, ``pair_ranks`` their merged ranks."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        token_by_rank = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(token_by_rank) < len(ranks)
            or min(token_by_rank) < 0
            or max(token_by_rank) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
            )
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        keys, merged_ranks = np.array(pairs, np.int64).reshape(-1, 2).T
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens,
            byte_ids,
            keys.copy(),
            np.append(merged_ranks, _NONE).astype(np.int32),
            pattern,
        )

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or -1 if the pair cannot be merged or either id is -1."""
        return self.pair_ranks[
            lookup_sorted(self.pair_keys, left.astype(np.int64) << 32 | right)
        ]


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file (one base64 token and its rank per line) from any file system accessible to Spark."""
    content = files.read_bytes(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    lines = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``. Special token strings are encoded as ordinary text.

    Null or empty text yields no tokens, and long text is not truncated. Returns one row per input row, including
    duplicates, so empty input gives an empty result. Other columns pass through unless an output column has their name.
    """
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)
    return derive_columns(
        docs,
        "text",
        lambda texts: [encode_texts(texts, Vocabulary(*vocab_bc.value))],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with ``decoded``, which is binary because a partial id sequence may end mid-character.

    Returns null if the array is null or contains a null or unknown id. Rows and columns are handled as in ``encode``.
    """
    vocab_bc = _broadcast_vocabulary(encoded, vocabulary)
    return derive_columns(
        encoded,
        "token_ids",
        lambda ids: [decode_ids(ids, Vocabulary(*vocab_bc.value))],
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode as in ``encode`` and add the round-tripped bytes as ``decoded``, using one Python worker for both."""
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, Vocabulary(*vocab_bc.value))
        return [ids, decode_ids(ids, Vocabulary(*vocab_bc.value))]

    return derive_columns(
        docs, "text", round_trip, "token_ids array<int>, decoded binary"
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens = [
        pa.array(matches, pa.binary())
        for matches in _pre_tokenize(texts.fill_null(""), vocabulary.pattern)
    ]
    dict_encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
    ids_by_pre_token = _encode_pieces(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    text_offsets = ids_by_pre_token.offsets.take(
        lengths_to_offsets(np.array([len(matches) for matches in pre_tokens]))
    )
    return pa.ListArray.from_arrays(text_offsets, ids_by_pre_token.values)


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.tokens))
    )
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    token_bytes = vocabulary.tokens.take(pc.if_else(in_range, flat_ids, None))
    tokens = pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null())
    return pc.binary_join(tokens, b"")


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


def _pre_tokenize(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the ``pattern`` matches for each text, treating newer Unicode characters as unassigned like tiktoken."""
    splitter, (new_char_pattern, translation_table) = (
        regex.compile(pattern),
        _build_unicode_compat_map(),
    )
    has_new_chars = pc.match_substring_regex(texts, new_char_pattern).to_pylist()
    for text, needs_translation in zip(texts.to_pylist(), has_new_chars, strict=True):
        if needs_translation:
            yield [
                text[match.start() : match.end()]
                for match in splitter.finditer(text.translate(translation_table))
            ]
        else:
            yield splitter.findall(text, concurrent=False)


@cache
def _build_unicode_compat_map() -> tuple[str, dict[int, str]]:
    """Build a pattern for letters, marks and digits known only to ``regex``, and a map from them to ``_UNASSIGNED``.

    ``regex`` uses a newer Unicode version than tiktoken. Arrow uses tiktoken's version, so it can identify them.
    """
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    regex_chars = pa.array(regex.findall(r"[\p{L}\p{M}\p{N}]", all_chars))
    new_chars = "".join(
        regex_chars.filter(pc.invert(pc.utf8_is_printable(regex_chars))).to_pylist()
    )
    return f"[{_UNASSIGNED}{new_chars}]", dict.fromkeys(
        map(ord, new_chars), _UNASSIGNED
    )


def _encode_pieces(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    linked_list = _TokenLinkedList(pre_tokens, vocabulary)
    while linked_list.queue:
        linked_list.merge(*linked_list.queue.pop())
    has_token = linked_list.token != _NONE
    return pa.ListArray.from_arrays(
        lengths_to_offsets(has_token)[linked_list.fences], linked_list.token[has_token]
    )


class _TokenLinkedList:
    """A doubly linked list of tokens, with unmergeable sentinel nodes (``fences``) before and after each pre-token."""

    def __init__(self, pre_tokens: pa.Array, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        # A pre-token that is already in the vocabulary is used as is, even if no sequence of merges produces it.
        vocab_ids = lookup_word_indices(vocabulary.tokens, pre_tokens)
        in_vocab = vocab_ids != _NONE
        lengths = np.where(in_vocab, 1, pc.binary_length(pre_tokens).to_numpy())
        self.fences = lengths_to_offsets(lengths + 1)
        starts = self.fences[:-1] + 1
        raw_bytes = np.frombuffer(
            b"".join(pre_tokens.filter(~in_vocab).to_numpy(zero_copy_only=False)),
            np.uint8,
        )
        self.token = np.full(self.fences[-1] + 1, _NONE, np.int32)
        self.token[starts[in_vocab]] = vocab_ids[in_vocab]
        self.token[concat_ranges(starts[~in_vocab], lengths[~in_vocab])] = (
            vocabulary.byte_ids[raw_bytes]
        )

        positions = np.arange(len(self.token))
        self.before = positions - 1
        self.after = positions + 1
        # Rank of the pair starting at each position. Queue entries with a different rank are stale.
        self.rank = vocabulary.rank_of_pairs(self.token, np.roll(self.token, -1))
        self.queue = RankQueue(len(vocabulary.tokens))
        self.queue.push(self.rank, positions)

    def merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the pairs in one rank bucket, with the same result as merging sequentially from left to right."""
        candidates = np.sort(candidates[self.rank[candidates] == rank])
        if not len(candidates):
            return
        pos = self._without_overlaps(candidates)
        left = self.before[pos]
        right = self.after[self.after[pos]]
        left_token = self.token[left]
        adjacent_merges = np.flatnonzero(right[:-1] == pos[1:])
        left[adjacent_merges + 1], left_token[adjacent_merges + 1] = (
            pos[adjacent_merges],
            rank,
        )
        left_rank = self.vocabulary.rank_of_pairs(left_token, np.int32(rank))
        right_rank = self.vocabulary.rank_of_pairs(np.int32(rank), self.token[right])

        # In some vocabularies a merge can create a higher-priority pair. Defer later merges in the same pre-token.
        priority_pos = pos[
            np.minimum(left_rank.view(np.uint32), right_rank.view(np.uint32)) < rank
        ]
        if len(priority_pos):
            deferred = candidates[self._lies_behind(priority_pos, candidates)]
            self.queue.push(self.rank[deferred], deferred)
            ready = ~self._lies_behind(priority_pos, pos)
            pos = pos[ready]
            left = left[ready]
            right = right[ready]
            left_rank = left_rank[ready]
            right_rank = right_rank[ready]

        removed_pos = self.after[pos]
        self.token[removed_pos] = self.rank[removed_pos] = _NONE
        self.token[pos], self.after[pos], self.before[right] = rank, right, pos
        self.rank[pos] = right_rank
        self.rank[left] = left_rank
        self.queue.push(
            np.concatenate([left_rank, right_rank]), np.concatenate([left, pos])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (e.g. ``aaaa``), starting with the first."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _lies_behind(
        self, sorted_markers: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether each position is preceded by one of ``sorted_markers`` in the same pre-token."""
        start_sentinels = self.fences[self.fences.searchsorted(positions) - 1]
        return sorted_markers.searchsorted(positions) > sorted_markers.searchsorted(
            start_sentinels
        )
