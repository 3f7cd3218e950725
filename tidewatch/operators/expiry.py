"""Keyed rows with a time to live (TTL): every write replaces a key's values and renews its expiry.

A *TTL span* is a sequence of writes during which the key never expired. It is one row with the key, the values
of its latest write, ``created_at``, ``expires_at`` and the number of ``writes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import interval_start, add_duration


def to_ttl_spans(writes: DataFrame, ttl: timedelta) -> DataFrame:
    """Convert each write to its own span, starting at ``arrived_at`` and assigned to a ``ttl``-long ``interval``.

    A key cannot expire within such an interval. Aggregating by key and interval is therefore lossless, and
    reduces even a hot key to a few rows for :func:`filter_since_last_expiry`.
    """
    arrived_at = F.col("arrived_at")
    return writes.withColumns(
        {
            "interval": interval_start(arrived_at, ttl),
            "created_at": arrived_at,
            "expires_at": add_duration(arrived_at, ttl),
        }
    )


def filter_since_last_expiry(spans: DataFrame, key: str) -> DataFrame:
    """Keep each key's spans starting from the latest one that began after all earlier spans had expired."""
    prior_window = (
        Window.partitionBy(key)
        .orderBy("created_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_prior = F.col("created_at") <= F.max("expires_at").over(prior_window)
    with_starts = spans.withColumn(
        "_born", F.when(overlaps_prior, None).otherwise(F.col("created_at"))
    )
    with_latest_start = with_starts.withColumn(
        "_born", F.max("_born").over(Window.partitionBy(key))
    )
    return with_latest_start.filter(F.col("created_at") >= F.col("_born")).drop("_born")


def _get_latest_write(
    spans: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    write_count: Column,
) -> DataFrame:
    aggregated = spans.groupBy(*keys).agg(
        F.max(F.struct("expires_at", *value_cols)).alias("_last"),
        F.min("created_at").alias("created_at"),
        write_count.alias("writes"),
    )
    return aggregated.select(keys[0], "_last.*", "created_at", "writes")


def merge_ttl_spans(spans: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Merge each key's spans since its last expiry, breaking timestamp ties by the greatest ``value_cols``."""
    return _get_latest_write(
        filter_since_last_expiry(spans, key), [key], value_cols, F.sum("writes")
    )


def apply_writes(
    writes: DataFrame, key: str, value_cols: Sequence[str], ttl: timedelta
) -> DataFrame:
    """Compute each key's current TTL span from ``writes``, with no prior state."""
    return merge_ttl_spans(
        _get_latest_write(
            to_ttl_spans(writes, ttl), [key, "interval"], value_cols, F.count("*")
        ),
        key,
        value_cols,
    )


def is_unexpired(now: Column) -> Column:
    """Check whether a key is still valid at ``now``. The ``expires_at`` bound is inclusive."""
    return F.col("expires_at") >= now
