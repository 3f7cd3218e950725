"""Behaviour events: feed parsing and stateless aggregations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import (
    day_bounds,
    epoch_seconds,
    format_epoch,
    interval_start,
    utc_date,
)
from tidewatch.operators.delimited import parse_delimited

# Sketch sizes, giving an error of about 1.1% for distinct users and about 0.02% for quantile ranks.
_DISTINCT_SKETCH_BITS = 13
_QUANTILE_SKETCH_SIZE = 16_384
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def parse_events(feed: DataFrame) -> DataFrame:
    """Parse each tab-separated ``payload`` into ``event_ms``, ``user_name`` and ``item``.

    A malformed line gets nulls in these columns and a ``reason`` of short, bad_time or bad_item.
    """
    field_names = ["event_ms", "user_name", "item"]
    return parse_delimited(
        feed, "payload", "\t", field_names, {"event_ms": "bad_time", "item": "bad_item"}
    )


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the parsed events that have no rejection ``reason``."""
    return parsed.filter(F.col("reason").isNull()).select(
        "msg_id", "arrived_at", "event_ms", "user_name", "item"
    )


def valid_events(feed: DataFrame) -> DataFrame:
    """Parse a feed and return its well-formed events, including duplicates."""
    return filter_valid_events(parse_events(feed))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by user, item and event time, adding the number of ``copies`` and the first arrival time."""
    return events.groupBy("user_name", "item", "event_ms").agg(
        F.count("*").alias("copies"), F.min("arrived_at").alias("first_arrived_at")
    )


def collect_events_per_batch(events: DataFrame, interval: timedelta) -> DataFrame:
    """Collect each user's events per arrival ``interval`` into a sorted list, keeping duplicates.

    The interval is part of the grouping key, so a high-volume user's events are spread over all tasks.
    """
    batches = events.groupBy(
        interval_start(F.col("arrived_at"), interval).alias("batch_start"), "user_name"
    )
    sorted_events = F.sort_array(F.collect_list(F.struct("item", "event_ms")))
    return batches.agg(
        sorted_events.alias("batch_events"), F.count("*").alias("event_count")
    )


def add_time_columns(
    df: DataFrame,
    epoch_col: str,
    unit: str,
    zone: str,
    pattern: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Derive epoch seconds, the formatted local time and month, and the local day bounds from ``epoch_col``."""
    epoch = F.col(epoch_col)
    day_start, day_end = day_bounds(epoch, unit, zone)
    return df.withColumns(
        {
            "event_s": epoch_seconds(epoch, unit),
            "local_text": format_epoch(epoch, unit, pattern, zone),
            "local_month": format_epoch(epoch, unit, "yyyyMM", zone),
            "day_start_s": day_start,
            "day_end_s": day_end,
        }
    )


def estimate_item_users(events: DataFrame) -> DataFrame:
    """Return each item's event count and approximate distinct user count, which is exact up to a few thousand.

    A theta sketch depends only on the set of users, so duplicates and row order do not affect the estimate.
    User names are hashed first because the sketch ignores empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("user_name"), _DISTINCT_SKETCH_BITS)
    return events.groupBy("item").agg(
        F.count("*").alias("event_count"),
        F.theta_sketch_estimate(sketch).alias("user_estimate"),
    )


def estimate_delay_quantiles(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Estimate delay quantiles per arrival date, and count the events delayed by more than ``max_delay``."""
    delays = events.filter(F.col("event_ms") > 0).select(
        utc_date(F.col("arrived_at")).alias("arrival_date"),
        (F.unix_millis("arrived_at") - F.col("event_ms")).alias("delay"),
    )
    daily_stats = delays.groupBy("arrival_date").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("delay") > max_delay // timedelta(milliseconds=1)).alias(
            "too_late"
        ),
        F.kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return daily_stats.withColumns(quantiles).drop("sketch")
