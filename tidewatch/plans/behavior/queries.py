"""Queries for behaviour events and user histories. The feed's latest arrival time is used as the current time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import add_duration
from tidewatch.operators import behavior, expiry
from tidewatch.operators.aggregates import latest, get_time_range
from tidewatch.operators.frequency import count_prior_events
from tidewatch.operators.history import HISTORY_TYPE, Retention, look_up_histories
from tidewatch.operators.layout import spread
from tidewatch.operators.ranking import take_smallest
from tidewatch.session import materialize, new_scratch_path
from tidewatch.sources.clients import make_folder_writer, write_in_chunks
from tidewatch.sources.exports import write_audited
from tidewatch.sources.filesystem import Folder
from tidewatch.sources.folders import KeyedTable
from tidewatch.sources.tables import read_table
from tidewatch.streaming.behavior import FrequencyBuffers, UserHistories
from tidewatch.streaming.replay import replay

RETENTION = Retention()
INCREMENTAL_LOAD_PERIOD = timedelta(hours=24)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_feed")


def _load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.valid_events(_read_feed(spark, data_dir))


def _get_latest_arrival_time(spark: SparkSession, data_dir: str) -> Column:
    return get_time_range(_read_feed(spark, data_dir))[1]


def behavior_event_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each behaviour line into a typed event, setting ``reason`` for malformed lines."""
    return behavior.parse_events(_read_feed(spark, data_dir)).select(
        "msg_id", "event_ms", "user_name", "item", "reason"
    )


def distinct_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, removing both redeliveries and duplicate sends."""
    return behavior.deduplicate_events(_load_valid_events(spark, data_dir))


def earliest_events(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the ``count`` earliest events by event time."""
    return take_smallest(
        _load_valid_events(spark, data_dir).drop("arrived_at"),
        ["event_ms", "msg_id"],
        count,
    )


def event_time_labels(
    spark: SparkSession, data_dir: str, zone: str = "+08:00"
) -> DataFrame:
    """Format each message's event time in ``zone`` and add the local day boundaries."""
    event_times = (
        _load_valid_events(spark, data_dir).select("msg_id", "event_ms").distinct()
    )
    return behavior.add_time_columns(
        event_times, "event_ms", "milliseconds", zone
    ).drop("event_ms")


def user_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect events into a sorted list per user and three-second arrival window."""
    return behavior.collect_events_per_batch(
        _load_valid_events(spark, data_dir), UserHistories.interval
    )


def audited_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid events and return the row counts and item checksum collected during the write."""
    parsed = behavior.parse_events(_read_feed(spark, data_dir))
    columns = behavior.filter_valid_events(parsed).columns
    return write_audited(
        parsed,
        F.col("reason").isNull(),
        "item",
        new_scratch_path(spark, "events"),
        *columns,
    )


def item_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per item."""
    return behavior.estimate_item_users(_load_valid_events(spark, data_dir))


def event_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles and count events that arrive beyond the retention horizon."""
    return behavior.estimate_delay_quantiles(
        _load_valid_events(spark, data_dir), RETENTION.horizon
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 25 events per user and item from the last 72 hours."""
    return RETENTION.recent(
        _load_valid_events(spark, data_dir), _get_latest_arrival_time(spark, data_dir)
    )


def item_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item activity features from capped histories so that no single user dominates."""
    return RETENTION.item_activity(
        _load_valid_events(spark, data_dir), _get_latest_arrival_time(spark, data_dir)
    )


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each commenter's history, returning null for users without one."""
    histories = RETENTION.histories(
        _load_valid_events(spark, data_dir), _get_latest_arrival_time(spark, data_dir)
    )
    return look_up_histories(read_table(spark, data_dir, "comment_feed"), histories)


def history_chunked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export histories to store clients in chunks of 64 users and summarize the records written."""
    path = new_scratch_path(spark, "exported-histories")
    Folder(spark, path).create()
    write_in_chunks(
        RETENTION.histories(
            _load_valid_events(spark, data_dir),
            _get_latest_arrival_time(spark, data_dir),
        ),
        make_folder_writer(path),
    )
    schema = f"user_name string, history {HISTORY_TYPE}, writer_id string, chunk_no int"
    exported = spark.read.schema(schema).parquet(path)
    return exported.select(
        "user_name",
        F.size("history").alias("entries"),
        F.array_max("history.event_ms").alias("newest_ms"),
        "writer_id",
        "chunk_no",
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last day's events into the stored histories and return them. Only active users are rewritten."""
    events = _load_valid_events(spark, data_dir)
    now = _get_latest_arrival_time(spark, data_dir)
    cutoff = add_duration(now, -INCREMENTAL_LOAD_PERIOD)
    table = KeyedTable(
        spark,
        new_scratch_path(spark, "histories"),
        f"user_name string, history {HISTORY_TYPE}, rewritten boolean",
        lambda df: latest(df, ["user_name"], ["rewritten"]),
    )
    initial_histories = RETENTION.histories(
        events.filter(F.col("arrived_at") < cutoff), cutoff
    )
    table.upsert(initial_histories.withColumn("rewritten", F.lit(False)), batch_id=0)
    new_events = behavior.valid_events(
        spread(_read_feed(spark, data_dir).filter(F.col("arrived_at") >= cutoff))
    )
    updated_histories = RETENTION.rewrite(
        table.read(),
        materialize(new_events.select("user_name", "item", "event_ms")),
        now,
    )
    table.upsert(
        updated_histories.withColumn("rewritten", F.lit(True)),
        batch_id=1,
        keep=F.size("history") > 0,
        compact=True,
    )
    return table.read()


def user_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's writes into a stored snapshot and return each active user's latest action.

    Each write refreshes a three-day TTL, and expired keys are removed.
    """
    events = _load_valid_events(spark, data_dir)
    now = _get_latest_arrival_time(spark, data_dir)
    cutoff = add_duration(now, -INCREMENTAL_LOAD_PERIOD)
    value_columns = ["msg_id", "item", "event_ms"]

    def build_ttl_spans(writes: DataFrame) -> DataFrame:
        return expiry.apply_writes(writes, "user_name", value_columns, RETENTION.ttl)

    def merge(df: DataFrame) -> DataFrame:
        return expiry.merge_ttl_spans(df, "user_name", value_columns)

    schema = """
        user_name string, msg_id bigint, item bigint, event_ms bigint,
        created_at timestamp, expires_at timestamp, writes bigint
    """
    table = KeyedTable(spark, new_scratch_path(spark, "snapshot"), schema, merge)
    table.upsert(
        build_ttl_spans(events.filter(F.col("arrived_at") < cutoff)),
        batch_id=0,
        keep=expiry.is_unexpired(cutoff),
    )
    table.upsert(
        build_ttl_spans(events.filter(F.col("arrived_at") >= cutoff)),
        batch_id=1,
        keep=expiry.is_unexpired(now),
        compact=True,
    )
    return table.read().drop("msg_id")


def user_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the stored user histories."""
    return replay(
        _read_feed(spark, data_dir),
        lambda output: UserHistories(spark, output, retention=RETENTION),
    ).result()


def frequency_buffer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the last 25 event times per user and item, in arrival order."""
    return replay(
        _read_feed(spark, data_dir),
        lambda output: FrequencyBuffers(spark, output, RETENTION),
    ).result()


def event_frequency_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent events for the same user and item as of each event's arrival, to backtest frequency caps."""
    return count_prior_events(_load_valid_events(spark, data_dir), RETENTION)
