"""Test chat windows against a reference greedy packer and check round-trip parsing. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from tests.llm.rows import table
from tests.tables import assert_rows_equal
from topicloom.llm import chat
from topicloom.llm.queries import chat_digests

PIECES = [
    chat.START,
    chat.SEPARATOR,
    chat.END,
    "</s>",
    "[INST]",
    "<<SYS>>",
    "&lt;",
    "&amp;",
    "&#91;",
    *"&<|[\\$\né😀 ",
]


def reference_chat_windows(
    turns: list[tuple],
    max_tokens: int,
    history_turns: int,
    history_tokens: int,
    block_size: int,
) -> list[tuple]:
    """Return (first_turn, turns, n_tokens, n_repeated, loss texts) per window, counting one token per character."""
    system_indices = [0] * (turns[0][0] == "system")
    windows = []

    def count_tokens(indices: list[int]) -> int:
        return sum(len(turns[index][1]) + chat.TEMPLATE_TOKENS for index in indices)

    for index in range(len(turns)):
        if index % block_size and (
            windows[-1][1] == system_indices
            or count_tokens([*windows[-1][1], index]) <= max_tokens
        ):
            windows[-1][1].append(index)
            continue
        prefix = system_indices[:index]
        history = list(range(max(index - history_turns, len(system_indices)), index))
        while history and (
            count_tokens(history) > history_tokens
            or count_tokens([*prefix, *history, index]) > max_tokens
        ):
            history.pop(0)
        windows.append((index, [*prefix, *history, index]))
    return [
        (
            first_turn,
            [turns[index] for index in indices],
            count_tokens(indices),
            indices.index(first_turn),
            [
                turns[index][1]
                for index in indices
                if index >= first_turn and turns[index][0] == "assistant"
            ],
        )
        for first_turn, indices in windows
    ]


@pytest.mark.parametrize(("history_turns", "block"), [(2, 512), (3, 7), (0, 5)])
def test_windows_match_reference_greedy_packing(
    spark, monkeypatch, history_turns, block
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block)
    rng, conversations = random.Random(1), {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (conv_id // 2) or [
            "assistant"
        ]
        conversations[conv_id] = [
            (role, rng.choice("ab😀") * rng.choice([0, 5, 9, 14, 30, 80]))
            for role in roles
        ]
    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    windows_df = chat.format_chats(
        table(spark, "conversations", rows), 70, history_turns, 30, length("text")
    )
    text = col("text")
    columns = (
        "first_turn",
        chat.parse_turns(text),
        "n_tokens",
        "n_repeated",
        chat.extract_loss_texts(text, col("loss_spans")),
    )
    expected = [
        (conv_id, *window)
        for conv_id, turns in conversations.items()
        for window in reference_chat_windows(turns, 70, history_turns, 30, block)
    ]
    assert sorted(windows_df.select("conv_id", *columns).collect()) == expected
    assert not re.search(
        "Python|Pandas|InArrow", windows_df._jdf.queryExecution().simpleString()
    )


def test_special_tokens_and_edge_case_rows_round_trip(spark):
    rng = random.Random(2)
    roles = ["user", "assistant"]
    rows = [
        (1, turn, roles[turn % 2], "".join(rng.choices(PIECES, k=turn % 9)))
        for turn in range(1300)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, None),
        (2, 1, "assistant", "b"),
        *[(2, 1, "assistant", "a")] * 2,
    ]
    rows += [(None, 0, chat.SEPARATOR, "no id")]
    rows += [
        (3, 2**63 - 1, "assistant", "long " * 100_000),
        (3, -(2**63), "system", ""),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def compute_expected_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), transcript_hash, len(loss_text), loss_hash

    turns_df = table(
        spark, "conversations", rows, clashing=["tokens", "place", "block", "turns"]
    )
    expected = [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in conversations.items()
    ]
    assert_rows_equal(
        chat_digests(turns_df).drop("formatted_chars", "n_windows"), expected
    )
    assert turns_df.where(
        chat.escape(col("text")).rlike(r"<\||</s>|\[INST\]|<<SYS>>")
    ).isEmpty()
    assert_rows_equal(chat_digests(turns_df.limit(0)), [])


def test_multi_block_conversations_are_hashed_without_aggregating_into_one_row(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 4)
    turn_counts = {None: 9, 1: 30, 2: 5, 3: 4}
    rows = [
        (conv_id, turn, "assistant", f"é{turn}")
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    turns_df = table(spark, "conversations", rows[::-1])

    def compute_expected_digests(n_turns: int) -> tuple:
        transcript, loss_text = (
            "".join(template.format(turn) for turn in range(n_turns))
            for template in ("assistant\né{}\n", "é{}")
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        windows = [
            range(max(first_turn - 2, 0), min(first_turn + 4, n_turns))
            for first_turn in range(0, n_turns, 4)
        ]
        formatted_turns = (
            f"{chat.START}assistant{chat.SEPARATOR}é{turn}{chat.END}"
            for window in windows
            for turn in window
        )
        return (
            n_turns,
            transcript_hash,
            len(loss_text),
            loss_hash,
            sum(map(len, formatted_turns)),
            len(windows),
        )

    digests_df = chat_digests(turns_df)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert_rows_equal(
            digests_df,
            [
                (conv_id, *compute_expected_digests(n_turns))
                for conv_id, n_turns in turn_counts.items()
            ],
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    collect_list_pattern = r"keys=\[conv_id#\d+L\], functions=\[collect_list"
    assert not re.search(
        collect_list_pattern, digests_df._jdf.queryExecution().simpleString()
    )
    assert (
        "InArrow"
        not in chat_digests(turns_df.where("conv_id = 3"))
        ._jdf.queryExecution()
        .simpleString()
    )


def test_single_block_conversations_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 4)
    rows = [
        (n_turns, turn, "user", "hello")
        for n_turns in (1, 4, 5, 9)
        for turn in range(n_turns)
    ]
    blocks_df = chat.format_chat_blocks(table(spark, "conversations", rows))
    assert_rows_equal(
        blocks_df.select("conv_id", "is_whole"),
        [(1, True), (4, True), *[(5, False)] * 2, *[(9, False)] * 3],
    )
    assert (
        blocks_df.where("is_whole")
        ._jdf.queryExecution()
        .simpleString()
        .count("Exchange hashpartitioning")
        == 1
    )
