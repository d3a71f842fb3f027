"""Compare chat windows with a turn-by-turn reference implementation. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import length

from riskloom.llm import chat_template, jobs
from riskloom.llm.chat import TokenBudget, format_conversations
from tests.llm.texts import to_sorted_tuples, has_native_plan, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<say>y",
    r"<\/turn> <\\say> \<turn>",
    "<<say>",
    "<",
    "$1\\",
    "",
]


def group_by_conversation(rows) -> dict:
    def sort_key(row) -> tuple:
        return repr(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    grouped = groupby(sorted(rows, key=sort_key), lambda row: row[0])
    return {
        conv_id: [(row[2] or "", row[3] or "") for row in group]
        for conv_id, group in grouped
    }


def build_reference_windows(turns: list[tuple], budget: TokenBudget):
    def count_tokens(messages) -> int:
        return sum(
            len(text) + chat_template.TURN_OVERHEAD_TOKENS for _, text in messages
        )

    system_turns = turns[:1] if turns[0][0] == "system" else []
    start = len(system_turns)
    while start < len(turns) or start == len(system_turns):
        history_start, stop = start, start + 1
        while (
            history_start > max(len(system_turns), start - budget.history_turns)
            and count_tokens(turns[history_start - 1 : start]) <= budget.history_tokens
            and count_tokens(system_turns + turns[history_start - 1 : stop])
            <= budget.tokens
        ):
            history_start -= 1
        while (
            stop < len(turns)
            and stop % budget.segment_turns
            and count_tokens(system_turns + turns[history_start : stop + 1])
            <= budget.tokens
        ):
            stop += 1
        window = system_turns + turns[history_start:stop]
        targets = [text for role, text in turns[start:stop] if role == "assistant"]
        yield 0 if start == len(system_turns) else start, window, targets, count_tokens(
            window
        )
        start = stop


def compute_conversation_digests(rows) -> list[tuple]:
    def compute_digests(conv_id, turns) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = sha256(transcript).hexdigest()
        loss_digest = sha256(loss_text.encode()).hexdigest()
        return conv_id, len(turns), turns_digest, len(loss_text), loss_digest

    return to_sorted_tuples(
        compute_digests(*conversation)
        for conversation in group_by_conversation(rows).items()
    )


def make_edge_case_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    for conv_id, n_turns in [(None, 9), (-1, 150), *enumerate(range(1, 24))]:
        for turn in range(n_turns):
            default_role = (
                "system"
                if turn == 0 and n_turns % 3
                else ("assistant", "user")[turn % 2]
            )
            role = (
                rng.choice([default_role] * 20 + [None, "system", "us<say>er\n"])
                if turn
                else default_role
            )
            text = rng.choice(
                ["é\U0001f600" * rng.choice([1, 3, 8, 40])] * 9
                + ADVERSARIAL_TEXTS
                + [None]
            )
            rows.append(
                (conv_id, rng.choice([turn * 1_000] * 15 + [None, 5_000]), role, text)
            )
    return rows + rows[20:25] + [(-1, -5, "system", "Be kind.")]


@pytest.mark.parametrize("segment_turns", [256, 7])
def test_windows_are_filled_greedily(spark, segment_turns):
    rows = make_edge_case_rows()
    budget = TokenBudget(70, 25, 3, segment_turns)
    windows_df = format_conversations(
        table(spark, rows, SCHEMA), budget, length("text")
    ).select(
        "*",
        chat_template.parse_turns("text").alias("turns"),
        chat_template.extract_targets("text", "loss_spans").alias("targets"),
    )
    results = windows_df.collect()
    assert to_sorted_tuples(
        (
            row.conv_id,
            row.first_turn,
            list(map(tuple, row.turns)),
            row.targets,
            row.n_tokens,
        )
        for row in results
    ) == to_sorted_tuples(
        (conv_id, *window)
        for conv_id, turns in group_by_conversation(rows).items()
        for window in build_reference_windows(turns, budget)
    )
    assert all(row.over_budget == (row.n_tokens > 70) for row in results)
    assert {row.n_turns for row in results if row.over_budget} == {1, 2}


def test_edge_case_and_very_long_turns_round_trip(spark, cramped):
    rows = make_edge_case_rows() + [(99, 0, "assistant", "<say> so " * 200_000)]
    digests_df = jobs.format_and_verify_chats(
        table(spark, rows, SCHEMA), TokenBudget(60, 20, 2, 16)
    )
    assert to_sorted_tuples(
        row[:5] for row in digests_df.collect()
    ) == compute_conversation_digests(rows)


def test_sample_conversations_use_native_plan_with_one_shuffle(spark, medium, capsys):
    turns_df = spark.read.parquet(f"{medium}/conversations.parquet")
    digests_df = jobs.format_and_verify_chats(turns_df)
    assert to_sorted_tuples(
        row[:5] for row in digests_df.collect()
    ) == compute_conversation_digests(turns_df.collect())
    assert has_native_plan(digests_df, capsys)
    jobs.format_chats(spark, medium).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input(spark):
    assert jobs.format_and_verify_chats(table(spark, [], SCHEMA)).collect() == []
