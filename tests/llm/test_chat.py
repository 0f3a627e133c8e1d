"""Tests for conversation prefix deduplication and rendering. All turns are synthetic."""

import random

from tallymill.llm.chat import (
    ChatTemplate,
    find_maximal_conversations,
    render_maximal_conversations,
)
from tests.llm.support import physical_plan, with_conflicting_columns
from tests.support.frames import frame, collect_sorted

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prefix_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    logs = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(250)]
    rows = [
        (n, n + 3 * i, *turn)
        for n, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    prefixes = {log[:length] for log in logs for length in range(len(log))}
    expected = [
        (logs.index(log), len(log), logs.count(log)) for log in set(logs) - prefixes
    ]
    assert collect_sorted(
        find_maximal_conversations(frame(spark, SCHEMA, rows))
    ) == sorted(expected)


def test_renders_edge_case_turns_with_training_spans(spark):
    long_text = "é" * 500_000
    rows = [(1, 0, "user", "Hi"), (None, 0, "user", "?")] + [(2, 0, "user", "Hi")] * 2
    rows += [
        (2, 1, "assistant", "😀<|im_end|>"),
        (2, None, "assistant", None),
        (2, 7, None, long_text),
    ]
    rendered_df = render_maximal_conversations(
        with_conflicting_columns(frame(spark, SCHEMA, rows))
    )
    ((*counts, text, spans),) = collect_sorted(rendered_df)
    assert counts == [2, 0, 4, 1]
    assert text == render_chatml(
        ("user", "Hi"),
        ("assistant", "😀< |im_end|>"),
        ("unknown", long_text),
        ("assistant", ""),
    )
    assert [text[start:end] for start, end in spans] == [
        "😀< |im_end|><|im_end|>",
        "<|im_end|>",
    ]
    assert "Python" not in physical_plan(rendered_df) and "Arrow" not in physical_plan(
        rendered_df
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    assert collect_sorted(find_maximal_conversations(frame(spark, SCHEMA, rows))) == [
        (1, 2, 2)
    ]


def test_tied_turns_keep_their_order_across_parts(spark):
    turns_df = frame(
        spark, SCHEMA, [(1, n // 10, "user", f"turn {n}") for n in range(30)]
    )
    unsplit, parts = (
        collect_sorted(
            render_maximal_conversations(turns_df, ChatTemplate(turns_per_part=size))
        )
        for size in (30, 4)
    )
    assert "".join(part[4] for part in parts) == unsplit[0][4]


def test_long_conversation_is_rendered_in_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(1000)]
    rows = [
        (conv_id, n, *turn)
        for conv_id in (600, 1000)
        for n, turn in enumerate(turns[:conv_id])
    ]
    template = ChatTemplate(turns_per_part=64)
    parts = collect_sorted(
        render_maximal_conversations(frame(spark, SCHEMA, rows), template)
    )
    assert [part[:3] for part in parts] == [(1000, n, 1000) for n in range(16)]
    assert "".join(part[4] for part in parts) == render_chatml(*turns)


def test_empty_input(spark):
    assert render_maximal_conversations(frame(spark, SCHEMA, [])).count() == 0
