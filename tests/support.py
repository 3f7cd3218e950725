"""Helpers to build and compare small tables."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tidewatch.streaming.job import StreamJob

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def to_row_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to nested tuples, normalizing timestamps to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        map(
            _normalize_value,
            table.to_pylist() if isinstance(table, pa.Table) else table,
        )
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Top-level floats use a relative tolerance."""
    actual = sorted(to_row_tuples(actual), key=repr)
    expected = sorted(to_row_tuples(expected), key=repr)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"got {actual_row!r:.400}, wanted {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def random_texts(
    fragments: Sequence[str], count: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate strings of up to ``max_fragments`` random fragments to cover edge cases that fixed examples miss."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def run_batches_with_restarts(
    make_job: Callable[[], StreamJob], batches: Iterable[DataFrame]
) -> StreamJob:
    """Process each batch with a new job to simulate restarts, then replay the last batch to simulate a retry."""
    for batch_id, batch in enumerate(batches):
        make_job().process(batch, batch_id)
    job = make_job()
    job.process(batch, batch_id)
    return job
