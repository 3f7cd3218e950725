"""Bounded activity histories: the latest events for each user and item.

Events are capped per user and item on the map side before grouping by user, so the number of rows a user
contributes to a task is bounded by the cap times the number of items, regardless of skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import interval_start, next_boundary, add_duration
from tidewatch.operators.expiry import filter_since_last_expiry, to_ttl_spans
from tidewatch.operators.ranking import top_per_key

# The storage key for a user's history is the user name followed by this suffix.
STORE_KEY_SUFFIX = "_freq"

HISTORY_TYPE = "array<struct<item: bigint, event_ms: bigint>>"

_USER_ITEM_KEY = ["user_name", "item"]


def _history_entry() -> Column:
    return F.when(F.col("item").isNotNull(), F.struct("item", "event_ms"))


def collect_histories(entries: DataFrame) -> DataFrame:
    """Collect each user's entries into a ``history`` array, sorted by item and then event time."""
    return entries.groupBy("user_name").agg(
        F.sort_array(F.collect_list(_history_entry())).alias("history")
    )


def look_up_histories(users: DataFrame, histories: DataFrame) -> DataFrame:
    """Return a ``found`` flag per distinct ``user_name``, plus the history and its size (null if not found)."""
    keys = users.select("user_name").filter(F.col("user_name").isNotNull()).distinct()
    return keys.join(histories, "user_name", "left").select(
        "user_name",
        F.col("history").isNotNull().alias("found"),
        F.array_size("history").alias("entries"),
        "history",
    )


@dataclass(frozen=True)
class Retention:
    """Retention policy: keep ``cap`` events per item within ``horizon``, until the user is inactive for ``ttl``."""

    cap: int = 25
    horizon: timedelta = timedelta(hours=72)
    ttl: timedelta = timedelta(days=3)

    def is_fresh(self, event_ms: Column, now: Column) -> Column:
        """Check whether an event is at most ``horizon`` old. Future events count as fresh."""
        return event_ms >= self._oldest_ms(now)

    def recent(self, events: DataFrame, now: Column) -> DataFrame:
        """Return the entries retained at ``now``. ``recency`` ranks them per user and item, newest first."""
        fresh_events = events.filter(self.is_fresh(F.col("event_ms"), now)).select(
            *_USER_ITEM_KEY, "event_ms"
        )
        return self._newest(fresh_events).select(*_USER_ITEM_KEY, "recency", "event_ms")

    def histories(self, events: DataFrame, now: Column) -> DataFrame:
        """Collect the :meth:`recent` entries into one row per user."""
        return collect_histories(self.recent(events, now))

    def item_activity(self, events: DataFrame, now: Column) -> DataFrame:
        """Count the users and retained history entries per item, using aggregation only to avoid a sort."""
        user_item_counts = (
            events.filter(self.is_fresh(F.col("event_ms"), now))
            .groupBy(*_USER_ITEM_KEY)
            .agg(
                F.least(F.count("*"), F.lit(self.cap)).alias("entries"),
                F.max("event_ms").alias("newest_ms"),
            )
        )
        return user_item_counts.groupBy("item").agg(
            F.count("*").alias("user_count"),
            F.sum("entries").alias("event_count"),
            F.count_if(F.col("entries") == self.cap).alias("full_users"),
            F.max("newest_ms").alias("newest_ms"),
        )

    def rewrite(
        self, stored_histories: DataFrame, events: DataFrame, now: Column
    ) -> DataFrame:
        """Merge stored and new entries for each user in ``events`` and prune at ``now``. A history may be empty."""
        users = events.select("user_name").distinct()
        stored_entries = stored_histories.join(users, "user_name", "left_semi").select(
            "user_name", F.inline("history")
        )
        retained = self.recent(
            stored_entries.union(events.select(*_USER_ITEM_KEY, "event_ms")), now
        )
        return collect_histories(users.join(retained, "user_name", "left"))

    def follow_arrivals(self, events: DataFrame) -> DataFrame:
        """Compute each user's ``history``, ``created_at`` and ``expires_at``, using arrival time as the clock.

        Rewriting a history on every event is equivalent to a single rewrite at the user's last arrival, over
        the entries since their last inactivity gap longer than ``ttl``. This computes that single rewrite.
        """
        writes = to_ttl_spans(events, self.ttl)
        span_aggs = [
            F.min("created_at").alias("created_at"),
            F.max("expires_at").alias("expires_at"),
        ]
        spans = writes.groupBy("user_name", "interval").agg(*span_aggs)
        entries = self._newest(
            writes.select(*_USER_ITEM_KEY, "interval", "event_ms"), "interval"
        )
        combined = entries.unionByName(spans, allowMissingColumns=True).repartition(
            "user_name"
        )
        return self.merge(
            combined.groupBy("user_name", "interval").agg(
                F.collect_list(_history_entry()).alias("history"), *span_aggs
            )
        )

    def merge(self, partial_histories: DataFrame) -> DataFrame:
        """Merge the :meth:`follow_arrivals` results of consecutive batches of a feed."""
        by_user = filter_since_last_expiry(partial_histories, "user_name").groupBy(
            "user_name"
        )
        merged = by_user.agg(
            F.flatten(F.collect_list("history")).alias("history"),
            F.min("created_at").alias("created_at"),
            F.max("expires_at").alias("expires_at"),
            self._oldest_ms(add_duration(F.max("expires_at"), -self.ttl)).alias(
                "oldest_ms"
            ),
        )
        fresh_entries = F.sort_array(
            F.filter("history", lambda entry: entry.event_ms >= F.col("oldest_ms"))
        )
        # The array is sorted, so an entry is within the cap unless the entry ``cap`` positions later has the same item.
        latest_entries = F.filter(
            "history",
            lambda entry, i: ~F.get("history", i + self.cap).item.eqNullSafe(
                entry.item
            ),
        )
        return (
            merged.withColumn("history", fresh_entries)
            .withColumn("history", latest_entries)
            .drop("oldest_ms")
        )

    def buffer_tails(self, events: DataFrame) -> DataFrame:
        """Return the last ``2 * cap`` events to arrive per user and item, the most that :meth:`buffers` needs."""
        by_arrival = [F.desc("arrived_at"), F.desc("msg_id")]
        return top_per_key(
            events, _USER_ITEM_KEY, by_arrival, 2 * self.cap, "_place"
        ).drop("_place")

    def buffers(self, tails: DataFrame, interval: timedelta) -> DataFrame:
        """Return ``times_ms``, the last ``cap`` event times in arrival order, for each user and item.

        In each ``interval`` with events, expired entries are evicted from the head of the buffer and new times
        are appended without an expiry check. The last interval evicts everything an earlier one would, so only
        the last needs to be applied.
        """
        user_item_events = tails.groupBy(*_USER_ITEM_KEY).agg(
            F.sort_array(
                F.collect_list(F.struct("arrived_at", "msg_id", "event_ms"))
            ).alias("events"),
            interval_start(F.max("arrived_at"), interval).alias("now"),
        )
        with_counts = user_item_events.withColumn(
            "older",
            F.size(F.filter("events", lambda event: event.arrived_at < F.col("now"))),
        )

        def stops_eviction(event: Column, index: Column) -> Column:
            is_buffered = index >= F.col("older") - self.cap
            return (index >= F.col("older")) | is_buffered & self.is_fresh(
                event.event_ms, F.col("now")
            )

        first_retained = F.array_position(
            F.transform("events", stops_eviction), True
        ).cast("int")
        start = F.greatest(first_retained, F.size("events") - self.cap + 1)
        return with_counts.select(
            *_USER_ITEM_KEY,
            F.slice("events.event_ms", start, self.cap).alias("times_ms"),
        )

    def _oldest_ms(self, now: Column) -> Column:
        return F.unix_millis(
            next_boundary(add_duration(now, -self.horizon), timedelta(milliseconds=1))
        )

    def _newest(self, entries: DataFrame, *extra_keys: str) -> DataFrame:
        return top_per_key(
            entries,
            [*_USER_ITEM_KEY, *extra_keys],
            [F.desc("event_ms")],
            self.cap,
            "recency",
        )
