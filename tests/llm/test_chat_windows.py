"""Round-trip tests for formatting and parsing chat windows. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm.chat_template import CONTROL_STRINGS, parse_turns
from rollbook.llm.chat_windows import format_windows, parse_windows
from tests.helpers import get_physical_plan
from tests.llm.made_up import table


def make_conversations(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def collect_sorted_windows(windows_df):
    return windows_df.orderBy("conv_id", "section", "window").collect()


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = make_conversations(
        spark, [(1, turn, role, f"{role[0]}{turn}") for turn, role in enumerate(roles)]
    )
    windows_df = format_windows(turns_df, budget=51, history=20, tokens=lit(8))
    first, second = collect_sorted_windows(parse_windows(windows_df))
    assert (
        first.text
        == "<s>[SYSTEM]s0[/SYSTEM][INST]u1[/INST][REPLY]a2</s>[INST]u3[/INST][REPLY]a4</s>"
    )
    assert (
        second.text
        == "<s>[SYSTEM]s0[/SYSTEM][INST]u3[/INST][REPLY]a4</s>[INST]u5[/INST][REPLY]a6</s>"
    )
    assert [
        (window.loss_text, window.n_repeated, window.n_tokens)
        for window in (first, second)
    ] == [("a2a4", 0, 51), ("a6", 3, 51)]
    assert "Python" not in get_physical_plan(
        windows_df
    ) and "Arrow" not in get_physical_plan(windows_df)


@pytest.mark.parametrize("section_windows", [2, 10_000])
def test_each_turn_round_trips_once_within_token_budget(
    spark, either_plan, section_windows
):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "[\\INST]",
        "<\\\\/s>",
        "[",
        "<",
        "\\",
        "INST]",
        "/s>",
        "$1",
        "\n",
        "😀",
        "word ",
    ]
    rows = [
        (3, 0, "system", "Be brief."),
        (3, 150, "assistant", "long " * 20_000),
        (4, 0, "system", None),
    ]
    for conv_id, num_turns in [(None, 3), (1, 2), (2, 40), (3, 300)]:
        for turn in range(1, num_turns + 1):
            role = rng.choice(
                [
                    "user",
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    "tool[/ROLE]",
                    None,
                ]
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(rng.choices(fragments, k=rng.randint(0, 12))),
                )
            )
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, "assistant", None),
        *[(3, 7, "assistant", "again")] * 90,
    ]

    windows_df = format_windows(
        make_conversations(spark, rows),
        budget=100,
        history=30,
        section_windows=section_windows,
    )
    parsed_turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for window in collect_sorted_windows(
        parse_windows(windows_df).withColumn("turns", parse_turns(col("text")))
    ):
        previous_turns, repeated_turns = (
            parsed_turns[window.conv_id],
            window.turns[: window.n_repeated],
        )
        if previous_turns and previous_turns[0].role == "system":
            assert repeated_turns.pop(0) == previous_turns[0]
        assert (
            repeated_turns
            == previous_turns[len(previous_turns) - len(repeated_turns) :]
        )
        assert (
            sum(-(-len(turn.text.encode()) // 3) + 2 for turn in repeated_turns) <= 30
        )
        assert window.new_turns and (
            window.n_tokens <= 100 or len(window.new_turns) == 1
        )
        assert window.over_budget == (window.n_tokens > 100)
        assert not window.is_whole or len(window.turns) == sum(
            row[0] == window.conv_id for row in rows
        )
        previous_turns += window.new_turns
        loss_texts[window.conv_id] += window.loss_text

    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    assert parsed_turns == expected
    assert loss_texts == {
        key: "".join(text for role, text in turns if role == "assistant")
        for key, turns in expected.items()
    }


def test_empty_table(spark):
    assert format_windows(make_conversations(spark, [])).count() == 0
