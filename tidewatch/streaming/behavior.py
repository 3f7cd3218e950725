"""Streaming jobs that track each user's recent activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.aggregates import get_time_range
from tidewatch.operators.behavior import filter_valid_events, parse_events, valid_events
from tidewatch.operators.expiry import is_unexpired
from tidewatch.operators.history import HISTORY_TYPE, STORE_KEY_SUFFIX, Retention
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.sources.buckets import BUCKETS, BucketedTable
from tidewatch.sources.clients import WriterFactory, write_in_chunks
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import KeyedTable
from tidewatch.sources.tables import SCHEMAS
from tidewatch.streaming.job import StreamJob, cached


def _add_store_key(histories_df: DataFrame) -> DataFrame:
    store_key = F.concat("user_name", F.lit(STORE_KEY_SUFFIX)).alias("store_key")
    return histories_df.select("user_name", store_key, "history", "expires_at")


class UserHistories(StreamJob):
    """Maintain each user's latest events per item in a keyed table that expires inactive users.

    Users are partitioned into ``buckets``, and each batch merges and rewrites only the affected buckets. Expired and
    empty histories are never returned, and are physically deleted when their bucket is next rewritten after expiry.
    Expiry is evaluated against the latest arrival time seen.

    To mirror the table to a key-value store, pass its client as ``store``. It receives each batch's changed rows,
    and should set ``store_key`` to expire at ``expires_at``, or delete the key if the history is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        buckets: int | None = None,
        retention: Retention = Retention(),
        store: WriterFactory | None = None,
    ):
        super().__init__(spark, output)
        schema = f"user_name string, history {HISTORY_TYPE}, created_at timestamp, expires_at timestamp"
        buckets = BUCKETS if buckets is None else buckets
        self.histories = BucketedTable(
            spark,
            self.output / "histories",
            schema,
            "user_name",
            retention.merge,
            buckets,
        )
        self.clock = KeyedTable(spark, self.output / "clock", "arrived_at timestamp")
        self.rejected = self.reject_table(SCHEMAS["behavior_feed"])
        self._retention, self._store = retention, store

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so that it is parsed once, retaining the raw text only for rejected records.
        raw_columns = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in ("msg_key", "payload")
        }
        with cached(parse_events(batch_df).withColumns(raw_columns)) as parsed_df:
            events_df = filter_valid_events(parsed_df)
            _, now = get_time_range(
                parsed_df.select("arrived_at").union(self.clock.read(before=batch_id))
            )
            self.rejected.write(rejected(parsed_df), batch_id)
            self.histories.upsert(
                self._retention.follow_arrivals(events_df),
                batch_id,
                keep=is_unexpired(now),
            )
            self.clock.replace(
                self.spark.range(1, numPartitions=1).select(now.alias("arrived_at")),
                batch_id,
            )
            if self._store:
                users_df = prepare_lookup_table(
                    events_df.select("user_name").distinct()
                )
                write_in_chunks(
                    _add_store_key(self.histories.read(keys=users_df)), self._store
                )

    def result(self) -> DataFrame:
        _, now = get_time_range(self.clock.read())
        return _add_store_key(
            self.histories.read().filter(is_unexpired(now) & (F.size("history") > 0))
        )


class FrequencyBuffers(StreamJob):
    """Maintain the most recent event times per user and item, in arrival order.

    The state persisted between batches is each pair's tail: its buffer plus the immediately preceding entries,
    which determine how many entries at the head of the buffer have expired.
    """

    def __init__(
        self, spark: SparkSession, output: str, retention: Retention = Retention()
    ):
        super().__init__(spark, output)
        schema = "user_name string, item bigint, arrived_at timestamp, msg_id bigint, event_ms bigint"
        self.tails = KeyedTable(
            spark, self.output / "buffers", schema, retention.buffer_tails
        )
        self._retention = retention

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tails.upsert(
            self._retention.buffer_tails(valid_events(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self._retention.buffers(self.tails.read(), self.interval)
