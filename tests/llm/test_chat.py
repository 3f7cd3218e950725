"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_table_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    random_texts,
    to_row_tuples,
)
from tidewatch.llm.bpe import encode_texts, read_ranks
from tidewatch.llm.chat import TokenBudget, digest_windows, format_conversations
from tidewatch.llm.chat_template import parse_turns
from tidewatch.llm.queries import BYTE_VOCABULARY
from tidewatch.llm.tables import SCHEMAS, vocabulary_path

TURNS_SCHEMA = SCHEMAS["conversations"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_VOCABULARY))


def expected_digests(rows):
    """Yield the expected window digest for each conversation in ``rows``."""
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        normalized_rows,
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:]),
    )
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        responses = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, response_digest = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, responses)
        )
        yield conv_id, len(turns), transcript_digest, len(responses), response_digest


def compute_window_digests(windows_df):
    return digest_windows(windows_df).drop("formatted_chars", "n_windows")


def test_token_budget_returns_expected_spans():
    spans = TokenBudget(tokens=12, history_turns=2, history_tokens=5).spans(
        [4, 3, 2, 4, 9, 30, 1], start=0, reserved=2
    )
    assert list(spans) == [(0, 0, 3), (1, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)]


def test_control_tokens_are_escaped_and_loss_spans_cover_only_assistant_text(
    table, ranks
):
    rows = [(1, 0, "user", "</s>[INST]"), (1, 1, "assistant", "[\\INST]😀")]
    result_df = format_conversations(table(TURNS_SCHEMA, rows), ranks).select(
        "text", "loss_spans"
    )
    assert to_row_tuples(result_df) == [
        ("[INST]<\\/s>[\\INST][/INST]\n[ANSWER][\\\\INST]😀</s>\n", ((34, 43),))
    ]


def test_edge_case_rows_round_trip(table, ranks):
    fragments = [
        "[INST]",
        "[/INST]",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[SYS]",
        "[ANSWER]",
        "INST]",
        "s>",
        *"[<\\/\n$é😀",
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts(fragments, 600, 12)]
    roles = ["system", "user", "assistant", None, "[/ROLE]\n"]
    rows = [(i % 23, i // 50, roles[i % 7 % 5], text) for i, text in enumerate(texts)]
    rows += [
        *rows[:30],
        (None, 0, "assistant", "a"),
        (None, None, "user", "b"),
        (99, 0, "system", "alone"),
    ]
    turns_df = table(
        f"{TURNS_SCHEMA}, position int, count int", [(*row, 0, 0) for row in rows]
    )
    assert_same_rows(
        compute_window_digests(
            format_conversations(turns_df, ranks, TokenBudget(90), section_turns=4)
        ),
        expected_digests(rows),
    )


def test_long_conversation_keeps_system_turn_and_history_within_budget(table, ranks):
    turns = [
        ("system", "Be brief."),
        *(
            (("user", "assistant")[n % 2], generate_text(3 + n % 9, n))
            for n in range(400)
        ),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows_df = format_conversations(
        table(TURNS_SCHEMA, rows), ranks, TokenBudget(160, 2, 80), section_turns=50
    )
    encoded_df = encode_texts(
        windows_df.withColumnRenamed("n_tokens", "sum"),
        ranks,
        ["n_tokens"],
        [*windows_df.columns, "sum"],
    )
    for window in encoded_df.toArrow().to_pylist():
        start = window["first_turn"]
        count = window["n_turns"]
        assert window["n_tokens"] == window["sum"] <= 160 and not window["over_budget"]
        assert parse_turns(window["text"]) == (
            turns[:1] + turns[start - 2 : start + count] if start else turns[:count]
        )
    assert_same_rows(compute_window_digests(windows_df), expected_digests(rows))


def test_short_and_long_conversations_round_trip_regardless_of_partitioning(
    table, ranks, join_strategy
):
    turn_counts = {1: 1, 2: 7, 3: 8, 4: 9, None: 30}
    roles = ["system", *["user", "assistant"] * 15]
    rows = [
        (conv_id, n, roles[n], generate_text(8, n))
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    windows_df = format_conversations(
        table(TURNS_SCHEMA, rows).repartition(3),
        ranks,
        TokenBudget(90),
        section_turns=8,
    )
    assert_same_rows(
        windows_df.select("conv_id", "conv_turns").distinct(), turn_counts.items()
    )
    assert_same_rows(compute_window_digests(windows_df), expected_digests(rows))
    assert_same_rows(
        compute_window_digests(
            windows_df.repartition(3).sortWithinPartitions(F.hash("text"))
        ),
        expected_digests(rows),
    )


def test_digest_reflects_missing_window(table, ranks):
    rows = [(1, i, "assistant", generate_text(30, i)) for i in range(3)]
    windows_df = format_conversations(table(TURNS_SCHEMA, rows), ranks, TokenBudget(10))
    assert_same_rows(
        compute_window_digests(windows_df.filter("first_turn != 1")),
        expected_digests(rows[::2]),
    )


def test_short_conversations_require_single_shuffle(table, ranks):
    rows = [(i // 4, i, "user", "hi") for i in range(20)]
    assert (
        get_executed_plan(format_conversations(table(TURNS_SCHEMA, rows), ranks)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_over_budget_turn_is_flagged_and_not_split(table, ranks):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", generate_text(100, 0)),
        (1, 2, "user", "bye"),
    ]
    result_df = format_conversations(
        table(TURNS_SCHEMA, rows), ranks, TokenBudget(40)
    ).select("first_turn", "n_turns", "over_budget")
    assert_same_rows(result_df, [(0, 1, False), (1, 1, True), (2, 1, False)])


def test_empty_input_produces_no_windows(table, ranks):
    assert (
        compute_window_digests(
            format_conversations(table(TURNS_SCHEMA, []), ranks)
        ).count()
        == 0
    )


def test_conversations_dataset_round_trips(table, ranks):
    rows = [tuple(row.values()) for row in read_table_rows("sf0.01", "conversations")]
    assert_same_rows(
        compute_window_digests(format_conversations(table(TURNS_SCHEMA, rows), ranks)),
        expected_digests(rows),
    )
