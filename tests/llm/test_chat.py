"""Test that chat windows respect the token budget and parse back to their turns. All conversations are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpus import records, with_conflicting_columns
from tillwise import SettingError
from tillwise.llm import chat, chat_template, queries
from tillwise.llm.chat import format_conversations, parse_windows
from tillwise.llm.chat_template import CONTROL_STRINGS
from tillwise.sources.tables import inline_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "<SYS>>",
    "\n",
    "$1",
    "é😀",
    " ok ",
]


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def make_adversarial_rows(seed):
    rng = random.Random(seed)
    rows = [
        (conv_id, -1, "system", "Be [INST] brief." * conv_id) for conv_id in (1, 2, 30)
    ]
    for conv_id, turn in itertools.product((0, 1, 2, 30, None), range(60)):
        role = rng.choice(["user", "assistant"] * 5 + ["system", None, "tool[SAYS]\n"])
        text = "".join(
            rng.choices(FRAGMENTS, k=rng.choice([0, 2, 5, 5, 20, 100]))
        ) or rng.choice([None, ""])
        rows.append((conv_id, rng.choice([turn] * 9 + [turn - 1, None]), role, text))
    return (
        rows
        + rows[5:15]
        + [(7, 0, "system", "all alone"), (8, 0, "assistant", "so long " * 100_000)]
    )


def test_escaping_removes_control_strings_and_is_reversible(spark):
    texts = ["".join(parts) for parts in itertools.product(FRAGMENTS, repeat=3)]
    escaped_col = chat_template.escape_markers(col("text"))
    df = inline_table(spark, "text string", zip(texts))
    for text, escaped, restored in df.select(
        "text", escaped_col, chat_template.unescape_markers(escaped_col)
    ).collect():
        assert restored == text and not any(
            marker in escaped for marker in CONTROL_STRINGS
        )
        assert escaped == text or any(
            marker in text.replace("\\", "") for marker in CONTROL_STRINGS
        )


@pytest.mark.parametrize("stretch_turns", [chat.STRETCH_TURNS, 5])
def test_windows_repeat_system_turn_and_history_but_exclude_them_from_loss(
    spark, monkeypatch, stretch_turns
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", stretch_turns)
    rows = [
        (1, turn, role, f"{role[0]}{turn}")
        for turn, role in enumerate(["system", *["user", "assistant"] * 3])
    ]
    windows = format_conversations(
        inline_table(spark, TURNS_SCHEMA, rows),
        lambda _: lit(10),
        budget=50,
        history=20,
    )
    first, second = windows.orderBy("first_turn").collect()
    assert (
        first.text
        == "<<SYS>>s0<</SYS>>\n[INST]u1[/INST]\n<s>a2</s>\n[INST]u3[/INST]\n<s>a4</s>\n"
    )
    assert (
        second.text
        == "<<SYS>>s0<</SYS>>\n[INST]u3[/INST]\n<s>a4</s>\n[INST]u5[/INST]\n<s>a6</s>\n"
    )
    assert [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ] == [["a2", "a4"], ["a6"]]
    assert [
        (row.first_turn, row.n_repeated, row.n_tokens) for row in (first, second)
    ] == [(0, 0, 50), (5, 3, 50)]


@pytest.mark.parametrize(("budget", "history"), [(300, 100), (120, 0), (1, 0)])
def test_each_turn_is_introduced_once_and_only_single_turn_windows_exceed_budget(
    spark, monkeypatch, budget, history
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 7)
    rows = make_adversarial_rows(budget)
    turns = with_conflicting_columns(
        inline_table(spark, TURNS_SCHEMA, rows), ["conv", "tokens", "place"]
    )
    windows = parse_windows(
        format_conversations(turns, length, budget, history)
    ).orderBy("first_turn")
    conversations = group_sorted_turns(rows)
    seen = defaultdict(list)
    for window in windows.withColumn(
        "all", chat_template.parse_turns(col("text"))
    ).collect():
        conversation = conversations[window.conv_id]
        repeated = window.all[: window.n_repeated]
        system_under_budget = (
            len(f"<<SYS>>{conversation[0][1]}<</SYS>>\n".replace("[INST]", "[\\INST]"))
            < budget
        )
        has_system = (
            conversation[0][0] == "system"
            and window.first_turn > 0
            and system_under_budget
        )
        assert window.first_turn == len(
            seen[window.conv_id]
        ) and window.n_tokens == len(window.text)
        assert window.over_budget == (window.n_tokens > budget) and (
            len(window.turns) == 1 or not window.over_budget
        )
        history_start = window.first_turn - len(repeated) + has_system
        assert (
            repeated
            == conversation[:has_system]
            + conversation[history_start : window.first_turn]
        )
        rendered_turns = re.findall(
            r"(?s).*?(?:<</SYS>>|\[/INST]|</s>|\[/SAYS])\n", window.text
        )
        assert len("".join(rendered_turns[has_system : window.n_repeated])) <= history
        assert window.targets == [
            text for role, text in window.turns if role == "assistant"
        ]
        seen[window.conv_id] += window.turns
    assert seen == conversations


@pytest.mark.parametrize("stretch_turns", [chat.STRETCH_TURNS, 60])
def test_in_order_windows_are_contiguous_and_sorted_with_or_without_chunking(
    spark, monkeypatch, stretch_turns
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", stretch_turns)
    rows = make_adversarial_rows(3)
    windows = format_conversations(
        inline_table(spark, TURNS_SCHEMA, rows), length, 300, 100, in_order=True
    )
    positions = windows.select(spark_partition_id(), "conv_id", "first_turn").collect()
    groups = [
        [row.first_turn for row in group]
        for _, group in itertools.groupby(positions, lambda row: row[:2])
    ]
    assert len(groups) == len(group_sorted_turns(rows)) and all(
        group == sorted(group) for group in groups
    )


@pytest.mark.parametrize("stretch_turns", [chat.STRETCH_TURNS, 7])
def test_chat_round_trip_digests_match_input_rows(
    spark, medium_dir, monkeypatch, stretch_turns
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", stretch_turns)
    rows = [
        tuple(row.values()) for row in records(medium_dir, "conversations")
    ] + make_adversarial_rows(0)
    expected = []
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    result = queries.chat_round_trip(inline_table(spark, TURNS_SCHEMA, rows))
    assert_same_rows(result.drop("formatted_chars", "n_windows"), expected)


def test_over_budget_system_turn_is_not_repeated(spark):
    rows = [
        (1, 0, "system", "so long " * 20_000),
        *((1, turn, "assistant", "ok") for turn in range(1, 2000)),
    ]
    first, *rest = format_conversations(
        inline_table(spark, TURNS_SCHEMA, rows), length, in_order=True
    ).collect()
    assert first.over_budget and not any(
        window.over_budget or "<<SYS>>" in window.text for window in rest
    )
    assert sum(len(window.loss_spans) for window in rest) == 1999


def test_empty_input_returns_no_windows_and_excessive_history_is_rejected(spark):
    assert format_conversations(inline_table(spark, TURNS_SCHEMA), length).count() == 0
    with pytest.raises(SettingError):
        format_conversations(
            inline_table(spark, TURNS_SCHEMA), length, budget=100, history=51
        )
