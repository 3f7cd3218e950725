"""Streaming jobs that count comments containing watched words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import comments
from tidewatch.operators.segmentation import Lexicon
from tidewatch.sources.folders import KeyedTable, PartitionedTable
from tidewatch.sources.jdbc import JdbcTable
from tidewatch.streaming.job import StreamJob


def daily_count_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily counts table, keyed by word and date and partitioned by month."""
    return PartitionedTable(
        spark,
        path,
        comments.DAILY_COUNTS_SCHEMA,
        "count_month",
        comments.add_daily_counts,
    )


class DailyWordFrequency(StreamJob):
    """Count the comments containing each watched word, grouped by arrival date.

    Counts are written to the JDBC location ``database`` if given, and to the ``counts`` directory otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        words_loader: Callable[[], DataFrame],
        database: str | None = None,
    ):
        super().__init__(spark, output)
        if database:
            self.counts = JdbcTable(
                spark, database, output, keys=["word", "count_date"], add="comments"
            )
        else:
            self.counts = daily_count_table(spark, self.output / "counts")
        self._lexicon, self._words = lexicon, words_loader

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = comments.find_watch_words(
            batch_df.select("arrived_at", "body"), self._lexicon, self._words()
        )
        self.counts.write(
            comments.daily_counts(matches_df, F.col("arrived_at")), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("word").agg(
        F.sum("comments").alias("comments"),
        F.min("first_counted_at").alias("first_counted_at"),
    )


class WatchWordTotals(StreamJob):
    """Maintain a running comment count per watched word, starting at the first reload after the word was added."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        words_loader: Callable[[], DataFrame],
    ):
        super().__init__(spark, output)
        schema = "word string, comments bigint, first_counted_at timestamp"
        self.totals = KeyedTable(spark, self.output / "totals", schema, _merge_totals)
        self._lexicon, self._words = lexicon, words_loader

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = comments.find_watch_words(
            batch_df.select("arrived_at", "body"), self._lexicon, self._words()
        )
        increments_df = comments.filter_watched_at_arrival(matches_df).select(
            "word",
            F.lit(1).alias("comments"),
            F.col("arrived_at").alias("first_counted_at"),
        )
        self.totals.upsert(_merge_totals(increments_df), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
