"""Streaming jobs that consume the raw review feed."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import reviews
from tidewatch.operators.ranking import add_global_row_number
from tidewatch.operators.segmentation import Lexicon
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import AppendTable
from tidewatch.sources.tables import SCHEMAS
from tidewatch.streaming.job import Sink, StreamJob, cached

RELAY_RATE = 1_000_000
_PORTIONS_PER_BATCH = 10**9


class ReviewIngestion(StreamJob):
    """Validate raw reviews, add game names, segment the text, and publish JSON messages keyed by game.

    Messages go to ``topic`` if given, otherwise to the ``messages`` folder. Invalid reviews and reviews
    of unmonitored games are written to ``rejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        games: Callable[[], DataFrame],
        lexicon: Lexicon,
        topic: Sink | None = None,
    ):
        super().__init__(spark, output)
        self.messages = AppendTable(
            spark, self.output / "messages", SCHEMAS["review_feed"]
        )
        self.rejected = self.reject_table(SCHEMAS["review_feed"])
        self._games, self._lexicon, self._topic = games, lexicon, topic or self.messages

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(reviews.screen_reviews(batch, self._games())) as validated:
            self.rejected.write(rejected(validated), batch_id)
            accepted = validated.filter(F.col("reason").isNull()).drop("payload")
            self._topic.write(
                reviews.encode_messages(
                    reviews.segment_reviews(accepted, self._lexicon)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return reviews.decode_messages(self.messages.read())


class GameNameEnrichment(StreamJob):
    """Add game names with an as-of join to the last game list loaded before arrival, dropping unmatched reviews."""

    def __init__(
        self, spark: SparkSession, output: str, timeline: Callable[[], DataFrame]
    ):
        super().__init__(spark, output)
        schema = "msg_id bigint, game_id bigint, entry_id bigint, game_name string"
        self.named = AppendTable(spark, self.output / "named", schema)
        self._timeline = timeline

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.named.write(
            reviews.join_games_as_of_arrival(
                reviews.valid_reviews(batch), self._timeline()
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.named.read()


class ReviewDeduplication(StreamJob):
    """Deduplicate reviews by game and text, keeping the first occurrence however late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle all duplicates to one task. An
    aggregation keeps the earliest and combines map-side. Its state holds a SHA-256 digest per review instead of
    the text, so the reviews are unioned with its output and then semi-joined to it on ``msg_id``.
    """

    state_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "msg_id bigint, arrived_at timestamp, game_id bigint, review string"
        self.passed = AppendTable(spark, self.output / "passed", schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        valid_reviews = reviews.valid_reviews(stream)
        # A review is new if all its occurrences have the same micro-batch timestamp.
        is_new = F.min("seen_at") == F.max("seen_at")
        first_ids = (
            valid_reviews.withColumn("seen_at", F.current_timestamp())
            .groupBy("game_id", F.unhex(F.sha2("review", 256)))
            .agg(
                F.when(is_new, F.min(F.struct("arrived_at", "msg_id"))["msg_id"]).alias(
                    "first_id"
                )
            )
        )
        return valid_reviews.unionByName(
            first_ids.select("first_id"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        first_ids = batch.filter(F.col("first_id").isNotNull()).select(
            F.col("first_id").alias("msg_id")
        )
        self.passed.write(
            batch.join(first_ids, "msg_id", "left_semi").dropDuplicates(["msg_id"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.passed.read()


class TopicRelay(StreamJob):
    """Forward raw reviews unchanged, keyed by game and rate-limited to ``rate`` records per interval.

    Invalid payloads keep their original key. Each micro-batch is published in chunks, in arrival order, and
    within a chunk a single task writes all records for a key in that order. Records go to ``topic`` if given,
    otherwise to the ``messages`` folder, where each chunk is stored as a separate batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: Sink | None = None,
        rate: int | None = None,
    ):
        super().__init__(spark, output)
        self.messages = AppendTable(
            spark, self.output / "messages", SCHEMAS["review_feed"]
        )
        self._topic = topic or self.messages
        self._rate = RELAY_RATE if rate is None else rate
        self._free_at = 0.0
        if self._rate < 1:
            raise ValueError(f"rate must be at least 1, not {rate}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key = F.coalesce(F.col("game_id").cast("string"), "msg_key")
        keyed = (
            reviews.validate_reviews(batch)
            .withColumn("msg_key", key)
            .select(*batch.columns)
        )
        with cached(
            add_global_row_number(keyed, "place", ["arrived_at", "msg_id"])
        ) as numbered:
            row_count = numbered.count()
            for chunk_index, offset in enumerate(range(0, row_count, self._rate)):
                chunk = numbered.filter(
                    F.col("place").between(offset + 1, offset + self._rate)
                )
                by_key = chunk.repartition(
                    F.coalesce("msg_key", F.col("place").cast("string"))
                )
                self._wait_for_turn(min(self._rate, row_count - offset))
                self._topic.write(
                    by_key.sortWithinPartitions("place"),
                    batch_id * _PORTIONS_PER_BATCH + chunk_index,
                )

    def result(self) -> DataFrame:
        return self.messages.read()

    def _wait_for_turn(self, row_count: int) -> None:
        time.sleep(max(self._free_at - time.monotonic(), 0))
        self._free_at = (
            time.monotonic() + self.interval.total_seconds() * row_count / self._rate
        )
