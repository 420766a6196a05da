"""Test that event folding matches a sequential replay and rendered conversations round-trip.

All chat turns are synthetic.
"""

import random
from collections.abc import Sequence

import pytest

from marquee.llm.chat import (
    fold_events,
    format_conversations,
    parse_turns,
    render_conversations,
    extract_loss_text,
)
from marquee.sources.scratch import create_literal_df
from tests.llm.support import index_by_id, uses_python_udf
from tests.support import values

EVENT_SCHEMA = "conv_id BIGINT, seq BIGINT, message_id STRING, kind STRING, role STRING, text STRING"
MESSAGE_SCHEMA = "conv_id BIGINT, position BIGINT, role STRING, text STRING"


def replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for conv_id, seq, message_id, kind, role, text in sorted(
        set(events), key=lambda e: e[1]
    ):
        message = messages.setdefault(
            (conv_id, message_id), {"position": seq, "text": ""}
        )
        message["role"] = role or message.get("role")
        if kind != "delta":
            message["text"], message["gone"] = "", kind == "delete"
        message["text"] += text or ""
    return sorted(
        (conv_id, message["position"], message["role"], message["text"])
        for (conv_id, _), message in messages.items()
        if not message.get("gone")
    )


def generate_shuffled_events(conv_ids: Sequence[int | None]) -> list[tuple]:
    rng = random.Random(8)
    kinds = ["delta"] * 12 + ["message", "edit", "regenerate", "delete"]
    return [
        (
            rng.choice(conv_ids),
            seq,
            rng.choice("abcdefgh"),
            rng.choice(kinds),
            rng.choice([None] * 9 + ["user", "assistant"]),
            rng.choice([None, f"<{seq}>"]),
        )
        for seq in rng.sample(range(-3000, 9000), 1500)
    ]


def test_merges_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, "q", "message", "user", "Helo"),
        (1, 1, "a", "message", "assistant", None),
        (1, 2, "a", "delta", None, "Wh"),
        (1, 3, "q", "edit", None, "Hello"),
        (1, 4, "a", "regenerate", None, None),
        (1, 6, "a", "delta", None, " there"),
        (1, 5, "a", "delta", None, "Hi"),
        (1, 5, "a", "delta", None, "Hi"),
        (1, 7, "x", "message", "user", "oops"),
        (1, 8, "x", "delete", None, None),
    ]
    rendered_df = format_conversations(create_literal_df(spark, events, EVENT_SCHEMA))
    row = index_by_id(rendered_df, "conv_id")[1]
    assert (
        row["formatted"]
        == "<turn user>\nHello</turn>\n<turn assistant>\nHi there</turn>\n"
    )
    assert [row["formatted"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "Hi there"
    ]
    assert not uses_python_udf(rendered_df)


def test_folding_out_of_order_events_matches_sequential_replay(spark):
    events = generate_shuffled_events(range(8))
    assert values(
        fold_events(create_literal_df(spark, events + events[:200], EVENT_SCHEMA))
    ) == replay_events(events)


@pytest.mark.parametrize(
    "hot_events", [0, 300, 1500], ids=["all hot", "two hot", "none hot"]
)
def test_hot_key_threshold_does_not_change_output(spark, hot_events):
    events_df = create_literal_df(
        spark, generate_shuffled_events([None, 0] * 4 + [1, 2, 3, 4]), EVENT_SCHEMA
    )
    result_df = format_conversations(
        events_df.selectExpr("*", "1 AS hot_id"), hot_events=hot_events
    )
    assert result_df.count() == 6
    assert index_by_id(result_df, "conv_id") == index_by_id(
        render_conversations(fold_events(events_df)), "conv_id"
    )


def test_unskewed_conversations_use_single_shuffle(spark, capsys):
    formatted_df = format_conversations(
        create_literal_df(spark, generate_shuffled_events(range(8)), EVENT_SCHEMA)
    )
    formatted_df.collect()
    formatted_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_extracts_loss_text_from_very_long_conversation(spark):
    text_expr = "concat(repeat('é😀 ', 20), id) AS text"
    messages_df = spark.range(100_000).selectExpr(
        "0 conv_id", "id position", "'assistant' role", text_expr
    )
    loss_text = render_conversations(messages_df).select(extract_loss_text()).first()[0]
    assert loss_text == "".join(f"{'é😀 ' * 20}{n}" for n in range(100_000))


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    # The first text is deliberately corrupted: it ends with a truncated UTF-8 sequence.
    text_expr = "if(id = 0, string(X'61F0'), 'b') AS text"
    messages_df = spark.range(2).selectExpr(
        "0 conv_id", "id position", "'assistant' role", text_expr
    )
    assert (
        render_conversations(messages_df).select(extract_loss_text()).first()[0]
        == "a\ufffdb"
    )


def test_control_strings_round_trip(spark):
    rng = random.Random(9)
    fragments = [
        "\\",
        "\\b",
        "\\l",
        "\\g",
        "turn",
        "<turn ",
        "</turn>",
        *">\n<😀/\ufeff",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (
            n % 3,
            n,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(900)
    ]
    messages.append((0, 900, "assistant", "long " * 200_000))
    rendered_df = render_conversations(
        create_literal_df(spark, messages, MESSAGE_SCHEMA)
    )
    parsed_df = rendered_df.withColumns(
        {"turns": parse_turns(), "loss": extract_loss_text()}
    )
    for conv_id, row in index_by_id(parsed_df, "conv_id").items():
        turns = [message[2:] for message in messages if message[0] == conv_id]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
        assert row["loss"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row["formatted"].count("<turn")
            == row["formatted"].count("</turn")
            == len(turns)
        )


def test_concatenated_parts_match_full_conversation(spark):
    messages_df = create_literal_df(
        spark, [(1, n, "assistant", str(n)) for n in range(25)], MESSAGE_SCHEMA
    )
    parts = values(
        render_conversations(messages_df, part_size=10), "part", "n_turns", "formatted"
    )
    assert [part[:2] for part in parts] == [(0, 10), (1, 10), (2, 5)]
    (full_text,) = values(render_conversations(messages_df), "formatted")
    assert "".join(part[2] for part in parts) == full_text


def test_handles_edge_case_rows_and_empty_input(spark):
    conflicting_exprs = ("*", "1 AS effect", "1 AS block", "1 AS turn", "1 AS part")
    events = [
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "delta", None, "a"),
        (None, 1, None, "edit", None, "z"),
        (None, None, None, "delete", None, None),
        (None, 2, None, None, None, "?"),
        (None, 3, None, "typing", None, "?"),
    ]
    events_df = create_literal_df(spark, events, EVENT_SCHEMA).selectExpr(
        *conflicting_exprs
    )
    assert values(fold_events(events_df)) == [(None, 1, None, "zab")]

    messages = [(None, 0, "b", "x")] * 2 + [
        (None, 0, "a", None),
        (None, None, None, "y"),
    ]
    rendered_df = render_conversations(
        create_literal_df(spark, messages, MESSAGE_SCHEMA).selectExpr(
            *conflicting_exprs
        )
    )
    turns_df = rendered_df.select(parse_turns().alias("turns"))
    assert values(turns_df, "turns.role", "turns.text") == [
        (["", "a", "b", "b"], ["y", "", "x", "x"])
    ]
    assert format_conversations(events_df.limit(0)).isEmpty()
