"""Turn order, loss flags and reading turns back. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import chat
from shoptrail.llm.chat_audit import audit_conversations
from shoptrail.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_round_trip(spark, rows):
    turns = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    result = audit_conversations(chat.format_turns(turns)).drop(
        "formatted_chars", "in_order"
    )
    assert_same_rows(result, list(expected_audit(rows)))


def test_formats_segments_with_loss_flags(spark):
    system, user, assistant, _ = chat.INSTRUCTION_TEMPLATE.roles
    template = chat.Template((system, user, replace(assistant, loss_on_closing=True)))
    turns = create_df(
        spark, [(1, 5, "assistant", "Hi</s>"), (1, 2, "user", "[INST]")], TURNS_SCHEMA
    )
    formatted = chat.format_turns(turns, template).orderBy("position").collect()
    assert [tuple(segment) for row in formatted for segment in row.segments] == [
        ("<s>[INST]", False),
        ("[␛INST]", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        ("Hi<␛/s>", True),
        ("</s>", True),
    ]


@pytest.mark.parametrize("turns_per_slice", [2, 4_096])
def test_validation_finds_first_out_of_order_turn(spark, monkeypatch, turns_per_slice):
    monkeypatch.setattr(chat, "TURNS_PER_SLICE", turns_per_slice)
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "bot",
        "-": None,
    }
    cases = {
        "sua": (None, True),
        "uattaua": (None, True),
        "uau": (None, False),
        "au": (0, False),
        "uuaa": (1, False),
        "uasua": (2, False),
        "uaxa": (2, False),
        "u-": (1, False),
    }
    rows = [
        (i, turn, roles[c], "")
        for i, case in enumerate(cases)
        for turn, c in enumerate(case)
    ]
    result = chat.validate_conversations(
        chat.format_turns(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        result, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_round_trips_injected_markers_nulls_and_ties(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_SLICE", 3)
    rng = random.Random(5)
    markers = chat.INSTRUCTION_TEMPLATE.markers
    parts = [*markers, *"␛[]<>/\\$\n😀", "[INST", "</s", "INST]"]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, "[SAYS]x␛", "User"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [*texts, "</s>␛" * 100_000]
    ]
    assert_round_trip(spark, rows + rows[:20])
    contents = [
        row.segments[1].text
        for row in chat.format_turns(create_df(spark, rows, TURNS_SCHEMA)).collect()
    ]
    assert not any(marker in text for text in contents for marker in markers)


def test_round_trips_sample_conversations_and_empty_input(spark, medium_tables):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(medium_tables, "conversations")
    ]
    assert_round_trip(spark, rows)
    assert_round_trip(spark, [])


@pytest.mark.parametrize(
    "order", ["conv_id, position", "conv_id, -position", "position"]
)
def test_audit_is_independent_of_row_order_and_batch_size(spark, monkeypatch, order):
    monkeypatch.setattr(chat, "TURNS_PER_SLICE", 4)
    rows = [
        (n, turn, "assistant", f"{n} {turn}") for n in range(1, 12) for turn in range(n)
    ]
    formatted = chat.format_turns(create_df(spark, rows, TURNS_SCHEMA))
    last_turns = formatted.filter("is_last").select("conv_id", "position")
    assert_same_rows(last_turns, [(n, n - 1) for n in range(1, 12)])
    reordered = formatted.coalesce(1).sortWithinPartitions(
        *map(F.expr, order.split(","))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = audit_conversations(reordered).drop("formatted_chars", "in_order")
        assert_same_rows(result, list(expected_audit(rows)))


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        chat.Template([chat.Role("a", "<<", ">>", []), chat.Role("b", "<<b", ">>", [])])
