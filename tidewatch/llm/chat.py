"""Split conversations into training windows that fit a token budget, with each response in exactly one loss mask.

Window boundaries come from prefix sums of per-turn token counts, within sections of a bounded number of turns. A
typical conversation fits in one section, and its text is shuffled once. Longer conversations have their turns numbered
first and are then distributed across tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.bpe import encode_texts
from tidewatch.llm.chat_template import (
    ASSISTANT,
    SYSTEM,
    parse_turns,
    format_turn_parts,
    unescape,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.ranking import running_sum
from tidewatch.session import store

TURNS_PER_SECTION = 512
_ROWS_PER_BATCH = 256
_SECTION_KEYS = ("conv_id", "section")
_WINDOW_SCHEMA = (
    "conv_id bigint, conv_turns bigint, first_turn bigint, n_turns int, n_context_turns int, n_tokens bigint, "
    "over_budget boolean, text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limit of ``tokens``, with repeated history capped at ``history_tokens`` and ``history_turns``."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def spans(
        self, token_counts: list[int], start: int, reserved: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(history_start, start, stop)`` indices for windows covering the turns from ``start`` onward.

        ``reserved`` is the system turn's token count. History is trimmed to make room for the first new turn, and a
        turn that exceeds the budget gets its own window.
        """
        prefix_sums = [0, *accumulate(token_counts)]
        capacity = self.tokens - reserved
        while start < len(token_counts):
            history_budget = max(
                min(self.history_tokens, capacity - token_counts[start]), 0
            )
            history_start = max(
                bisect_left(prefix_sums, prefix_sums[start] - history_budget),
                start - self.history_turns,
            )
            stop = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
                start + 1,
            )
            yield history_start, start, stop
            start = stop


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``transform`` in small batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = transform(_iter_records(batches))
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _format_turns(numbered_turns: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Compute each turn's zero-based ``position``, formatted ``text``, ``n_tokens``, and content offset and length."""
    prefix, content, suffix = format_turn_parts(F.col("role"), F.col("text"))
    formatted = numbered_turns.select(
        "conv_id",
        "conv_turns",
        (F.col("count").cast("long") - 1).alias("position"),
        "role",
        F.length(prefix).alias("said_start"),
        F.length(content).alias("said_length"),
        F.concat(prefix, content, suffix).alias("text"),
    )
    return encode_texts(formatted, ranks, ["n_tokens"], keep=formatted.columns)


def _partition_into_sections(
    turns: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Partition and sort turns by section, replicating the system turn and preceding history into later sections."""
    position = F.col("position")
    own_section = F.floor(position / section_turns)
    last_section = F.floor((position + history_turns) / section_turns)
    is_system = (position == 0) & (F.col("role") == SYSTEM)
    assigned = turns.withColumn(
        "section",
        F.explode(
            F.sequence(
                own_section, F.when(is_system, own_section).otherwise(last_section)
            )
        ),
    )

    section_starts = turns.where((position > 0) & (position % section_turns == 0))
    later_sections = section_starts.select(
        F.col("conv_id").alias("owner"), own_section.alias("section")
    )
    system_copies = (
        turns.where(is_system)
        .join(later_sections, F.col("conv_id").eqNullSafe(F.col("owner")))
        .drop("owner")
    )
    return (
        assigned.unionByName(system_copies)
        .repartition(*_SECTION_KEYS)
        .sortWithinPartitions(*_SECTION_KEYS, "position")
    )


def _build_sections(
    conversations: DataFrame,
    ranks: Mapping[bytes, int],
    budget: TokenBudget,
    section_turns: int,
) -> DataFrame:
    """Return the formatted turns, colocated and sorted within each ``section`` of a conversation."""
    sanitized = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_counts = sanitized.groupBy(F.col("conv_id").alias("owner")).agg(
        F.count("*").alias("conv_turns")
    )
    long_convs = prepare_lookup_table(
        turn_counts.where(F.col("conv_turns") > section_turns)
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("owner"))
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]

    ordered_spec = Window.partitionBy("conv_id").orderBy(*sort_cols)
    unbounded_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = {
        "count": F.row_number().over(ordered_spec),
        "conv_turns": F.count("*").over(unbounded_spec),
    }
    short_convs = (
        sanitized.join(long_convs, join_condition, "left_anti")
        .withColumns(count_cols)
        .sortWithinPartitions("conv_id", *sort_cols)
    )
    short_conv_turns = _format_turns(short_convs, ranks).withColumn("section", F.lit(0))
    if long_convs.isEmpty():
        return short_conv_turns
    long_conv_turns = store(
        _format_turns(
            running_sum(
                sanitized.join(long_convs, join_condition),
                "count",
                F.lit(1),
                ["conv_id"],
                sort_cols,
            ),
            ranks,
        )
    )
    return short_conv_turns.unionByName(
        _partition_into_sections(long_conv_turns, budget.history_turns, section_turns)
    )


def _build_window(
    context: list[dict], new_turns: list[dict], budget: TokenBudget
) -> dict:
    offsets = accumulate(
        (len(turn["text"]) for turn in new_turns),
        initial=sum(len(turn["text"]) for turn in context),
    )
    responses = [
        (offset + turn["said_start"], turn)
        for offset, turn in zip(offsets, new_turns)
        if turn["role"] == ASSISTANT
    ]
    n_tokens = sum(turn["n_tokens"] for turn in context + new_turns)
    return {
        "conv_id": new_turns[0]["conv_id"],
        "conv_turns": new_turns[0]["conv_turns"],
        "first_turn": new_turns[0]["position"],
        "n_turns": len(new_turns),
        "n_context_turns": len(context),
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
        "text": "".join(turn["text"] for turn in context + new_turns),
        "loss_spans": [
            {"start": start, "end": start + turn["said_length"]}
            for start, turn in responses
        ],
    }


def _build_section_windows(
    turns: list[dict], budget: TokenBudget, section_turns: int
) -> Iterator[dict]:
    section_start = turns[0]["section"] * section_turns
    system = (
        turns[:1] if (turns[0]["position"], turns[0]["role"]) == (0, SYSTEM) else []
    )
    dialogue = turns[len(system) :]
    n_history_turns = sum(turn["position"] < section_start for turn in dialogue)
    if section_start == 0 and not dialogue:
        yield _build_window([], system, budget)
    reserved = sum(turn["n_tokens"] for turn in system)
    for history_start, start, stop in budget.spans(
        [turn["n_tokens"] for turn in dialogue], n_history_turns, reserved
    ):
        if section_start == start == 0:
            yield _build_window([], system + dialogue[:stop], budget)
        else:
            yield _build_window(
                system + dialogue[history_start:start], dialogue[start:stop], budget
            )


def format_conversations(
    conversations: DataFrame,
    ranks: Mapping[bytes, int],
    budget: TokenBudget = TokenBudget(),
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Split ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window's ``text`` begins with ``n_context_turns`` turns repeated from earlier windows: the system turn, if the
    conversation starts with one, and recent history. These are followed by ``n_turns`` new turns, starting at index
    ``first_turn``. ``loss_spans`` are the end-exclusive code point ranges of the assistant content in the new turns.
    ``n_tokens`` is computed with the BPE vocabulary ``ranks``. Turns are never truncated: if one does not fit, its
    window is flagged ``over_budget``. A new window also begins every ``section_turns`` turns. ``conv_turns`` is the
    conversation's total turn count.

    A null text or role is treated as an empty string. Rows are sorted by ``turn`` (nulls last), then by role and text,
    and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if (
        budget.tokens < 1
        or not 0 <= budget.history_turns < section_turns
        or section_turns < 2
    ):
        raise ValueError(
            "a window needs a positive budget, and a section two turns or more and more than the history"
        )

    def split_into_windows(turns: Iterator[dict]) -> Iterator[dict]:
        for _, section in groupby(turns, itemgetter(*_SECTION_KEYS)):
            yield from _build_section_windows(list(section), budget, section_turns)

    sections = _build_sections(conversations, ranks, budget, section_turns)
    return _map_records(
        sections, split_into_windows, StructType.fromDDL(_WINDOW_SCHEMA)
    )


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_context_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_colocated_windows(windows: Iterator[dict]) -> Iterator[dict]:
    """Yield a ``digest`` per short conversation whose windows are all contiguous. Pass other windows through."""
    for (conv_id, conv_turns), group in groupby(
        windows, itemgetter("conv_id", "conv_turns")
    ):
        if conv_turns <= TURNS_PER_SECTION:
            group = sorted(group, key=itemgetter("first_turn"))
            if sum(window["n_turns"] for window in group) == conv_turns:
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(conv_id, group),
                }
                continue
        yield from ({"conv_id": conv_id, "window": window} for window in group)


def _digest_remaining_windows(parts: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_digested), group in groupby(
        parts, lambda part: (part["conv_id"], part["window"] is None)
    ):
        if is_digested:
            yield from map(itemgetter("digest"), group)
        else:
            yield _digest_conversation(conv_id, map(itemgetter("window"), group))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute checksums of formatted windows for auditing against their source. Return one row per ``conv_id``.

    ``turns_sha256`` hashes the role and text, each followed by a line feed, of all ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` code points in the loss spans, after unescaping. The windows may be in any order, but
    only those of long or non-contiguous conversations are shuffled. Hashing is inherently sequential, so each such
    conversation streams through a single task in constant memory.
    """
    window_schema = StructType.fromDDL(_WINDOW_SCHEMA)
    digest_schema = StructType.fromDDL(_DIGEST_SCHEMA)
    partial_schema = (
        StructType()
        .add("conv_id", "long")
        .add("digest", digest_schema)
        .add("window", window_schema)
    )
    partial_results = _map_records(
        windows.select(*window_schema.names), _digest_colocated_windows, partial_schema
    )
    ordered = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_records(ordered, _digest_remaining_windows, digest_schema)
