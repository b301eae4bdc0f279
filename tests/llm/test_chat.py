"""Tests that chat windows respect the token budget and preserve every turn. Data is synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length, lit

from tallyweir.llm.chat import format_conversations
from tallyweir.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_masked_text,
    parse_turns,
    unescape,
)
from tallyweir.llm.corpus import SCHEMAS, read_corpus
from tallyweir.operators.slices import MIN_ROWS_CONF_KEY
from tallyweir.session import settings
from tests.llm.support import LONG_TEXT
from tests.support import assert_rows, get_final_plan, make_df

ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "|text|>",
    "é😀",
    "\n",
    "a",
]


def make_conversations_df(spark, rows):
    turns_df = make_df(spark, SCHEMAS["conversations"], rows)
    return turns_df.selectExpr(
        "*", "0 AS tokens", "0 AS place", "0 AS cell", "0 AS count"
    )


def unpack_conversations(windows_df):
    text = col("text")
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns(text),
            "loss": extract_masked_text(text, col("loss_spans")),
        }
    )
    by_conversation = defaultdict(list)
    for window in sorted(parsed_df.collect(), key=lambda window: window.first_turn):
        by_conversation[window.conv_id].append(window)
    return by_conversation


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts = [
        ("".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9))),)
        for _ in range(5000)
    ]
    escaped_col = escape(col("text"))
    rows = (
        make_df(spark, "text string", texts)
        .select("text", escaped_col, unescape(escaped_col))
        .collect()
    )
    for text, escaped, unescaped in rows:
        assert unescaped == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_formats_conversation_into_expected_windows(spark):
    turns = [("system", "S"), ("user", "q1"), ("assistant", "a1")]
    turns += [("user", "q2"), ("assistant", "a2")]
    windows_df = format_conversations(
        make_conversations_df(
            spark, [(1, turn, *row) for turn, row in enumerate(turns)]
        ),
        budget=20,
        history=5,
        count_tokens=lambda _: lit(1),
    )
    system, q1, a1, q2, a2 = (f"<s>{role}<|text|>{text}</s>" for role, text in turns)
    first_window = (1, 0, 0, 20, system + q1 + a1 + q2, [(63, 65)])
    assert_rows(windows_df, [first_window, (1, 4, 2, 15, system + q2 + a2, [(63, 65)])])


@pytest.mark.parametrize(("budget", "history"), [(200, 80), (90, 0), (20, 10)])
def test_window_invariants_hold_for_skewed_random_conversations(spark, budget, history):
    rng, conversations = random.Random(budget), {}
    for conv_id in range(80):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * 400
        conversations[conv_id] = [
            (
                role,
                "".join(
                    rng.choices(
                        ADVERSARIAL_FRAGMENTS, k=rng.choice([0, 1, 2, 4, 6, 30])
                    )
                ),
            )
            for role in roles[: rng.randint(1, 14) if conv_id else None]
        ]
    rows = [
        (key, 3 * turn, *row)
        for key, turns in conversations.items()
        for turn, row in enumerate(turns)
    ]
    rng.shuffle(rows)
    options = {"budget": budget, "history": history, "count_tokens": length}
    actual = unpack_conversations(
        format_conversations(make_conversations_df(spark, rows), **options)
    )

    def count_tokens(turns):
        return sum(len(role) + len(text) + 3 for role, text in turns)

    assert actual.keys() == conversations.keys()
    for conv_id, windows in actual.items():
        turns = conversations[conv_id]
        system = turns[: conv_id % 2 == 0 and count_tokens(turns[:1]) < budget]
        assert [
            turn for window in windows for turn in window.turns[window.n_repeated :]
        ] == turns
        targets = "".join(text for role, text in turns if role == "assistant")
        assert "".join(window.loss for window in windows) == targets
        assert len(windows) == 1 or count_tokens(turns) > budget
        max_history = min(history, (budget - count_tokens(system)) // 2)
        for window in windows:
            assert window.turns[: len(system)] == system
            assert window.n_tokens == count_tokens(window.turns)
            assert window.n_tokens <= budget or len(window.turns) <= len(system) + 1
            overlap = window.turns[len(system) : window.n_repeated]
            start = window.first_turn - len(overlap)
            assert (
                overlap == turns[start : window.first_turn]
                and count_tokens(overlap) <= max_history
            )
            if start > len(system):
                prev_turn_tokens = count_tokens(turns[start - 1 : start])
                assert (
                    count_tokens(overlap) + prev_turn_tokens > max_history
                    or window.n_tokens + prev_turn_tokens > budget
                )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (1, -4, None, None),
        (None, 0, "system", "S"),
        (None, 1, "user", LONG_TEXT),
    ]
    rows += [(None, 2, "assistant", None)]
    actual = unpack_conversations(
        format_conversations(make_conversations_df(spark, rows))
    )
    assert {
        key: [window.turns for window in windows] for key, windows in actual.items()
    } == {
        1: [[("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]],
        None: [
            [("system", "S"), ("user", LONG_TEXT)],
            [("system", "S"), ("assistant", "")],
        ],
    }
    assert format_conversations(make_conversations_df(spark, [])).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udf_or_cross_join(spark, given_dir):
    with settings(spark, {MIN_ROWS_CONF_KEY: "1000"}):
        plan = get_final_plan(
            format_conversations(read_corpus(spark, given_dir, "conversations"))
        )
    assert plan.count("Exchange") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
