"""Pack conversations into training windows within a token budget, using only built-in Spark functions.

A window contains complete turns: the conversation's system turn, a short history, and as many new turns as fit. Window
boundaries are computed from prefix sums of the turns' token counts. The loss mask covers only new assistant turns, so
each contributes to the loss exactly once, even when it is repeated as history.

Conversations are packed in blocks of ``BLOCK_TURNS``. Those that fit in one block are grouped in a single shuffle.
Longer ones are identified from the ids alone and numbered section by section, which distributes them across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.tables import null_to_empty, store

# A turn is rendered as START role SEPARATOR text END.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# (character, lookahead pattern, replacement) rules that escape the markers above and those of other common chat
# templates. The ampersand is escaped first so that text that already looks escaped also round-trips.
ESCAPES = (
    ("&", r"amp;|lt;|#91;", "&amp;"),
    ("<", r"\||/?s>|</?SYS>>", "&lt;"),
    ("[", r"/?INST\]", "&#91;"),
)
BUDGET = 1024
HISTORY_TURNS = 2
HISTORY_TOKENS = 384
BLOCK_TURNS = 512
# Per-turn overhead: three markers plus the role.
TEMPLATE_TOKENS = 4
# Approximates a subword tokenizer: about one token per four letters, three digits or one other character.
_TOKEN_PATTERN = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]{1,4}|\p{N}{1,3}|[^ ]| {2,8}"


def format_chats(
    turns: DataFrame,
    budget: int = BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Pack ``turns`` (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Each window repeats up to ``history_turns`` earlier turns, totaling at most ``history_tokens`` tokens.
    ``text_tokens`` supplies precomputed token counts for each row's text; by default they are estimated. Returns one
    row per window: conv_id, first_turn (zero-based position of the first new turn), text, n_tokens, n_repeated (number
    of leading turns repeated from an earlier window), loss_spans (start and end code point offsets into ``text``, end
    exclusive) and over_budget.

    A turn too long for any window is not truncated: it gets its own window, flagged over_budget. A system turn is
    retained across windows if it comes first. A null role or text is treated as empty, rows with a null conv_id form
    one conversation, and rows with a null turn sort last. Ties are broken by role, then text, and duplicates are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    blocks = format_chat_blocks(
        turns, budget, history_turns, history_tokens, text_tokens
    )
    return blocks.select("conv_id", inline("windows"))


def format_chat_blocks(
    turns: DataFrame,
    budget: int = BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Return each block's ordered ``windows`` (see ``format_chats``). ``is_whole`` flags single-block conversations."""
    if budget < 1 or history_tokens < 0 or not 0 <= history_turns < BLOCK_TURNS:
        raise ValueError(
            f"need a positive budget, and a history of 0 to {BLOCK_TURNS - 1} turns"
        )
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (lit(None) if text_tokens is None else text_tokens)
        .cast("long")
        .alias("tokens"),
    )
    long_ids = broadcast_if_small(
        store(long_conversations(turns), "long_conversations")
    )
    single_blocks = _build_single_blocks(
        rows.join(long_ids, "conversation", "left_anti")
    )
    split_blocks = _split_blocks(
        _add_turn_positions(rows.join(long_ids, "conversation", "left_semi")),
        history_turns,
    )
    blocks = single_blocks.unionByName(split_blocks).withColumn(
        "sums", _prefix_sums(col("turns.tokens"))
    )
    block_turns = col("turns")
    prefix_sums = col("sums")
    n_system = col("n_system")

    def slice_window(span: Column) -> Column:
        span_turns = F.slice(
            block_turns, span["start"] + 1, span["end"] - span["start"]
        )
        return struct(
            block_turns[span["fresh"]]["place"].alias("first_turn"),
            concat(
                F.slice(block_turns, 1, least(n_system, span["start"])), span_turns
            ).alias("turns"),
            _count_span_tokens(prefix_sums, n_system, span["start"], span["end"]).alias(
                "n_tokens"
            ),
            (least(n_system, span["start"]) + span["fresh"] - span["start"]).alias(
                "n_repeated"
            ),
        )

    def render_window(window: Column) -> Column:
        return struct(
            window["first_turn"].alias("first_turn"),
            concat_ws("", transform(window["turns"], _render_turn)).alias("text"),
            window["n_tokens"].alias("n_tokens"),
            window["n_repeated"].alias("n_repeated"),
            _compute_loss_spans(window["turns"], window["first_turn"]).alias(
                "loss_spans"
            ),
            (window["n_tokens"] > budget).alias("over_budget"),
        )

    windows = transform(
        transform(
            _compute_window_spans(budget, history_turns, history_tokens), slice_window
        ),
        render_window,
    )
    return blocks.select("conversation.conv_id", "is_whole", windows.alias("windows"))


def long_conversations(turns: DataFrame) -> DataFrame:
    """Return each ``conversation`` (a struct wrapping conv_id) that spans multiple blocks. Reads only the ids."""
    turn_counts = turns.groupBy(struct("conv_id").alias("conversation")).count()
    return turn_counts.filter(col("count") > BLOCK_TURNS).drop("count")


def escape(text: Column) -> Column:
    for character, lookahead, escaped in ESCAPES:
        text = regexp_replace(text, rf"\{character}(?={lookahead})", escaped)
    return text


def unescape(text: Column) -> Column:
    for character, _, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(character))
    return text


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into an array of unescaped (role, text) structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        body = substr(rendered_turn, lit(len(START) + 1))
        role, text = (
            unescape(substring_index(body, SEPARATOR, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(window_text, rf"\Q{END}\E"), ""), parse_turn)


def extract_loss_texts(window_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(window_text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _add_turn_positions(rows: DataFrame) -> DataFrame:
    """Add each turn's position (``place``) and ``n_turns``, sorting sections separately and combining only counts."""
    rows = rows.withColumn(
        "section", coalesce(expr(f"turn div {BLOCK_TURNS}"), lit(2**63 - 1))
    )
    conversation_window = Window.partitionBy("conversation")
    section_offsets = (
        rows.groupBy("conversation", "section")
        .count()
        .select(
            "conversation",
            "section",
            (
                F.sum("count").over(conversation_window.orderBy("section"))
                - col("count")
            ).alias("n_before"),
            F.sum("count").over(conversation_window).alias("n_turns"),
        )
    )
    section_window = Window.partitionBy("conversation", "section").orderBy(
        "turn", "role", "text", "tokens"
    )
    joined = rows.join(section_offsets, ["conversation", "section"])
    return joined.withColumn(
        "place", col("n_before") + row_number().over(section_window) - 1
    )


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Build one row per single-block conversation, with the same schema as ``_split_blocks``."""
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", "role", "text", "tokens"))
    )
    return (
        rows.groupBy("conversation")
        .agg(sorted_turns.alias("rows"))
        .select(
            "conversation",
            transform(transform("rows", _escape_turn), _counted).alias("turns"),
            (col("rows")[0]["role"] == "system").cast("int").alias("n_system"),
            lit(0).alias("n_borrowed"),
            lit(True).alias("is_whole"),
        )
    )


def _split_blocks(numbered: DataFrame, history_turns: int) -> DataFrame:
    """Return one row per block of escaped turns with token counts. The first n_borrowed come from earlier blocks."""
    turn_block, last_block = (
        expr(f"({position}) div {BLOCK_TURNS}") for position in ("place", "n_turns - 1")
    )
    history_block = least(
        expr(f"(place + {history_turns}) div {BLOCK_TURNS}"), last_block
    )
    is_system = (col("place") == 0) & (col("role") == "system")
    exploded = numbered.select(
        "conversation",
        explode(
            sequence(turn_block, when(is_system, last_block).otherwise(history_block))
        ).alias("block"),
        _counted(_escape_turn(struct("role", "text", "tokens"), col("place"))).alias(
            "turn"
        ),
        is_system.alias("is_system"),
    )
    blocks = exploded.groupBy("conversation", "block").agg(
        sort_array(collect_list("turn")).alias("turns"),
        count_if("is_system").cast("int").alias("n_system"),
        count_if(col("turn.place") < col("block") * BLOCK_TURNS)
        .cast("int")
        .alias("n_borrowed"),
    )
    return blocks.drop("block").withColumn("is_whole", lit(False))


def _escape_turn(row: Column, place: Column) -> Column:
    role, text = (escape(row[name]).alias(name) for name in ("role", "text"))
    return struct(
        place.cast("long").alias("place"), role, text, row["tokens"].alias("tokens")
    )


def _counted(turn: Column) -> Column:
    tokens = coalesce(turn["tokens"], regexp_count(turn["text"], lit(_TOKEN_PATTERN)))
    return turn.withField("tokens", tokens + TEMPLATE_TOKENS)


def _prefix_sums(tokens: Column) -> Column:
    initial = array(lit(0).cast("long"))
    return aggregate(
        tokens, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def _compute_window_spans(
    budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Compute a block's windows as turn indices: history in ``[start, fresh)`` and new turns in ``[fresh, end)``."""
    prefix_sums = col("sums")
    n_system = col("n_system")

    def start_window(turn: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = prefix_sums[turn] - prefix_sums[start] <= history_tokens
            return history_fits & (
                _count_span_tokens(prefix_sums, n_system, start, turn + 1) <= budget
            )

        earliest_start = greatest(turn - history_turns, least(n_system, turn))
        start = coalesce(
            array_min(F.filter(sequence(earliest_start, turn), fits_budget)), turn
        )
        return array(
            struct(start.alias("start"), turn.alias("fresh"), (turn + 1).alias("end"))
        )

    def assign_turn(spans: Column, turn: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), current.withField("end", turn + 1)
        )
        is_system_only = current["end"] == n_system
        can_extend = is_system_only | (
            _count_span_tokens(prefix_sums, n_system, current["start"], turn + 1)
            <= budget
        )
        return when(can_extend, extended).otherwise(concat(spans, start_window(turn)))

    empty_spans = array().cast("array<struct<start:int,fresh:int,end:int>>")
    return aggregate(
        sequence("n_borrowed", size("turns") - 1), empty_spans, assign_turn
    )


def _count_span_tokens(
    prefix_sums: Column, n_system: Column, start: Column, end: Column
) -> Column:
    return prefix_sums[least(n_system, start)] + prefix_sums[end] - prefix_sums[start]


def _render_turn(turn: Column) -> Column:
    return concat(lit(START), turn["role"], lit(SEPARATOR), turn["text"], lit(END))


def _compute_loss_spans(turns: Column, first_turn: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + len(START) + length(turn["role"]) + len(SEPARATOR)
        end = start + length(turn["text"])
        is_target = (turn["role"] == "assistant") & (turn["place"] >= first_turn)
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(is_target, extended).otherwise(acc["spans"])
        return struct((end + len(END)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    return aggregate(
        turns, struct(lit(0).alias("length"), empty_spans.alias("spans")), add_turn
    )["spans"]
