"""Split conversations into training windows that fit a token budget.

Window boundaries come from prefix sums of the per-turn token counts. Every window repeats the
system turn and some history, but the loss mask covers only its new assistant turns, so each turn is
trained on once.

Very long conversations are first split into segments with a fixed number of turns. Each segment
gets a copy of the context it needs and is packed independently, so no task holds more than one
segment. Only built-in Spark functions are used, and the text of a single-segment conversation is
shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    every,
    expr,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm import chat_template as template
from riskloom.llm.corpus import text_or_empty
from riskloom.operators.joins import broadcast_if_fits
from riskloom.operators.ordering import number_rows
from riskloom.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"

# Subword tokenizers use roughly one token per six letters and one per other non-space character.
_TOKEN = r"[\p{L}\p{M}]{1,6}|\S"


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for a training window.

    A window has at most ``tokens`` tokens, including template markers. Of those, up to
    ``history_tokens`` repeat up to ``history_turns`` complete preceding turns. A new window also
    starts every ``segment_turns`` turns, which bounds the work per task.
    """

    tokens: int = 1_024
    history_tokens: int = 384
    history_turns: int = 4
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens:
            raise ValueError("The history must be shorter than a window.")
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("The history must be shorter than a segment.")


def format_conversations(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    ``token_count`` gives the number of tokens in each row and is estimated if omitted. In addition
    to ``conv_id``, each window has:

    - ``first_turn``: the 0-based position of its first new turn in the conversation;
    - ``n_turns``, of which the first ``n_repeated`` are context from earlier windows;
    - ``text`` and its ``loss_spans``, as half-open code point ranges from ``start`` to ``stop``;
    - ``n_tokens``, and ``over_budget``, which flags a single turn that does not fit alongside the
      system turn. Such a turn is not truncated.

    The system turn is the first turn, if it has that role. A null text or role is treated as empty,
    and a null token count as 0. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces an empty result.
    """
    return format_segments(conversations, budget, token_count).select(
        "conv_id", inline("windows")
    )


def format_segments(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Like ``format_conversations``, but return one row per ``segment`` with a ``windows`` array.

    ``is_whole`` is true when the segment is the only one in its conversation.
    """
    text_tokens = (
        regexp_count(text_or_empty(), lit(_TOKEN))
        if token_count is None
        else token_count
    )
    turns = conversations.select(
        # Wrapping the key in a struct makes equality null-safe.
        struct("conv_id").alias("chat"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (
            greatest(text_tokens.cast("bigint"), lit(0)) + template.TURN_OVERHEAD_TOKENS
        ).alias("tokens"),
    )
    turns_with_offsets = _with_prefix_sums(_assign_segments(turns, budget), budget)
    rendered = transform("windows", lambda window: _render_window(window, budget))
    return _pack_windows(turns_with_offsets).withColumn("windows", rendered)


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text"), asc("tokens")]


def _assign_segments(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add each turn's ``segment`` and, in multi-segment conversations, its row number ``place``."""
    segment_size = budget.segment_turns
    single_segment_cols = {
        "place": lit(None).cast("bigint"),
        "segment": lit(0).cast("bigint"),
    }
    long_chats = materialize(
        turns.groupBy("chat").count().filter(col("count") > segment_size)
    )
    if long_chats.isEmpty():
        return turns.withColumns(single_segment_cols)

    long_chats = broadcast_if_fits(long_chats)
    numbered = number_rows(
        turns.join(long_chats, "chat"), _turn_order(), "place", ["chat"]
    )
    turn_segment = f"(place - 1) div {segment_size}"
    last_segment = f"(count - 1) div {segment_size}"
    history_segment = f"least((place - 1 + {budget.history_turns}) div {segment_size}, {last_segment})"
    max_segment = (
        f"if(place = 1 AND role = '{SYSTEM}', {last_segment}, {history_segment})"
    )
    replicated_turns = numbered.withColumn(
        "segment", expr(f"explode(sequence({turn_segment}, {max_segment}))")
    )
    short_chat_turns = turns.join(long_chats, "chat", "left_anti").withColumns(
        single_segment_cols
    )
    return short_chat_turns.unionByName(replicated_turns.drop("count"))


def _with_prefix_sums(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add each turn's cumulative token offsets ``start`` and ``stop``, excluding the system turn.

    A window starting at the turn would include history from offset ``origin`` and end no later than
    offset ``reach``.
    """
    segment_spec = Window.partitionBy("chat", "segment")
    ordered_spec = segment_spec.orderBy("position")
    row_number = coalesce(
        "place", F.row_number().over(segment_spec.orderBy(*_turn_order()))
    )
    start = col("start")
    stop = col("stop")
    capacity = col("room")
    recent_starts = collect_list(start).over(
        ordered_spec.rowsBetween(-budget.history_turns, 0)
    )
    starts_in_budget = F.filter(
        "recent",
        lambda offset: (start - offset <= budget.history_tokens)
        & (stop - offset <= capacity),
    )
    return (
        turns.withColumn("position", row_number - 1)
        .withColumn("pinned", (col("position") == 0) & (col("role") == SYSTEM))
        .withColumn(
            "handed_on", col("position") < col("segment") * budget.segment_turns
        )
        .withColumn("weight", expr("if(pinned, 0, tokens)"))
        .withColumn(
            "room", budget.tokens - F.sum(expr("tokens - weight")).over(segment_spec)
        )
        .withColumn("stop", F.sum("weight").over(ordered_spec))
        .withColumn("start", stop - col("weight"))
        .withColumn("recent", recent_starts)
        .withColumn("origin", coalesce(array_min(starts_in_budget), start))
        .withColumn("reach", greatest(col("origin") + capacity, stop))
    )


def _pack_windows(turns: DataFrame) -> DataFrame:
    """Pack turns greedily, starting a new window at the first turn past the current ``reach``."""
    turn = struct(
        *(
            "position",
            "start",
            "stop",
            "origin",
            "reach",
            "tokens",
            "pinned",
            "handed_on",
        ),
        (col("role") == ASSISTANT).alias("is_target"),
        template.header("role").alias("header"),
        template.escape("text").alias("text"),
    )
    start_candidate = when(
        ~col("handed_on"), struct("position", "start", "stop", "origin", "reach")
    )
    segments = turns.groupBy("chat", "segment").agg(
        sort_array(collect_list(turn)).alias("turns"),
        sort_array(collect_list(start_candidate)).alias("own"),
        every(isnull("place")).alias("is_whole"),
    )

    def fits_in_window(turn: Column, first_turn: Column) -> Column:
        # The system turn has zero weight here, and always shares a window with the next turn.
        return (turn.stop <= first_turn.reach) | (turn.start == first_turn.start)

    def start_window_if_full(first_turns: Column, turn: Column) -> Column:
        is_full = ~fits_in_window(turn, element_at(first_turns, -1))
        return when(is_full, concat(first_turns, array(turn))).otherwise(first_turns)

    def build_window(first_turn: Column) -> Column:
        def is_in_window(turn: Column) -> Column:
            return turn.pinned | (turn.start >= first_turn.origin) & fits_in_window(
                turn, first_turn
            )

        window_turns = F.filter("turns", is_in_window)
        return struct(
            first_turn.position.alias("first_turn"), window_turns.alias("turns")
        )

    first_turns = aggregate("own", array(get("own", 0)), start_window_if_full)
    windows = transform(first_turns, build_window).alias("windows")
    return segments.select("chat.conv_id", "segment", "is_whole", windows)


def _render_window(window: Column, budget: TokenBudget) -> Column:
    def is_new(turn: Column) -> Column:
        return turn.position >= window.first_turn

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + length(turn.header)
        stop = start + length(turn.text)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn.is_target & is_new(turn), extended_spans).otherwise(acc.spans)
        return struct((stop + len(template.CLOSE)).alias("chars"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    initial_acc = struct(lit(0).alias("chars"), empty_spans.alias("spans"))
    turns = window.turns
    rendered_turns = transform(
        turns, lambda t: concat(t.header, t.text, lit(template.CLOSE))
    )
    n_tokens = aggregate(
        turns.tokens, lit(0).cast("bigint"), lambda total, n: total + n
    )
    return struct(
        window.first_turn.alias("first_turn"),
        size(turns).alias("n_turns"),
        size(F.filter(turns, lambda turn: ~is_new(turn))).alias("n_repeated"),
        array_join(rendered_turns, "").alias("text"),
        aggregate(turns, initial_acc, accumulate_loss_spans).spans.alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )
