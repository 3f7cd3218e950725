"""Streaming line and word counts.

Per-interval counts are stored as partial sums, one per micro-batch, and merged by the output table. This needs
no streaming state or watermark, so late lines are always counted.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import render_template
from tidewatch.functions.times import add_duration
from tidewatch.operators import cells, words
from tidewatch.operators.aggregates import sum_by_key, get_time_range
from tidewatch.operators.layout import get_shuffle_partitions
from tidewatch.operators.ranking import running_sum
from tidewatch.sources.folders import AppendTable, KeyedTable
from tidewatch.sources.intervals import IntervalPartitionedTable
from tidewatch.streaming.job import PREVIEW_ROWS, StreamJob, cached


def _merge_word_counts(counts: DataFrame) -> DataFrame:
    return sum_by_key(counts, ["batch_start", "word"], "occurrences")


def _drop_null_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line").isNotNull())


class LiveWordCount(StreamJob):
    """Count words per one-second interval and print a preview of each micro-batch's counts."""

    interval = timedelta(seconds=1)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.counts = KeyedTable(
            spark,
            self.output / "counts",
            words.INTERVAL_COUNTS_SCHEMA,
            _merge_word_counts,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(words.count_words_per_interval(batch, self.interval)) as counts:
            self.counts.upsert(counts, batch_id)
            counts.show(PREVIEW_ROWS)

    def result(self) -> DataFrame:
        return self.counts.read()


class SavedWordCount(StreamJob):
    """Write word counts to both the ``text`` and ``typed`` tables, partitioned by interval.

    If a later micro-batch adds lines to an interval, its whole partition is overwritten with the updated counts.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.text = IntervalPartitionedTable(
            spark, self.output, "text", "value string", "text"
        )
        self.typed = IntervalPartitionedTable(
            spark, self.output, "typed", "word string, occurrences bigint"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = words.count_words_per_interval(batch, self.interval)
        with cached(
            counts.select(
                "word", "occurrences", F.unix_millis("batch_start").alias("start_ms")
            )
        ) as new_counts:
            combined_counts = new_counts.union(self.typed.read_beside(new_counts))
            # Range partitioning gives most intervals one file, but splits skewed ones and keeps all tasks busy.
            repartitioned = combined_counts.repartitionByRange(
                get_shuffle_partitions(new_counts), "start_ms", "word"
            )
            with cached(
                sum_by_key(repartitioned, ["start_ms", "word"], "occurrences")
            ) as totals:
                self.typed.stage(totals, batch_id)
                self.text.stage(
                    totals.withColumn(
                        "value", render_template(words.COUNT_LINE_TEMPLATE)
                    ),
                    batch_id,
                )
        # Stage both tables before publishing either, so a retried batch never double-counts.
        self.typed.publish(batch_id, replace=True)
        self.text.publish(batch_id, replace=True)

    def result(self) -> DataFrame:
        """Return the counts present in both tables. Words with line breaks are matched on the last rendered line."""
        typed = self.typed.read().withColumn(
            "saved_line", render_template(words.COUNT_LINE_TEMPLATE)
        )
        with_last_line = typed.withColumn(
            "value", F.substring_index("saved_line", "\n", -1)
        )
        matched = with_last_line.join(
            self.text.read(), ["start_ms", "value"], "left_semi"
        )
        return matched.select(
            F.timestamp_millis("start_ms").alias("batch_start"),
            "word",
            "occurrences",
            "saved_line",
        )


class SlidingLineCounts(StreamJob):
    """Count occurrences of each line in sliding windows of length ``size`` that start every ``slide``.

    By default, counts are visible while a window is open and late lines are always accepted. With ``lateness``,
    each window is written once, after the watermark passes its end. Lines that arrive after that are written
    to ``rejected``, once per missed window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lateness: timedelta | None = None,
        size: timedelta = timedelta(seconds=20),
        slide: timedelta = timedelta(seconds=10),
    ):
        super().__init__(spark, output)
        self.counts = KeyedTable(
            spark,
            self.output / "counts",
            "window_start timestamp, window_end timestamp, occurrences bigint, line string",
            lambda df: sum_by_key(
                df, ["window_start", "window_end", "line"], "occurrences"
            ),
        )
        self.rejected = self.reject_table(
            "arrived_at timestamp, line string, window_end timestamp"
        )
        self._clock = KeyedTable(spark, self.output / "clock", "arrived_at timestamp")
        self.interval = slide
        self._size = size
        self._lateness = lateness
        self.state_mode = None if lateness is None else "append"

    def plan(self, stream: DataFrame) -> DataFrame:
        if self._lateness is None:
            return stream
        counts = self._count(
            stream.withWatermark(
                "arrived_at", f"{self._lateness.total_seconds()} seconds"
            )
        )
        # Spark does not report which late rows it drops, so union the input with the counts to detect them.
        return counts.unionByName(
            _drop_null_lines(stream).select("arrived_at", "line"),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._lateness is None:
            self.counts.upsert(self._count(batch), batch_id)
        else:
            self.counts.upsert(batch.filter(F.col("occurrences").isNotNull()), batch_id)
            self._keep_late_lines(
                batch.filter(F.col("occurrences").isNull()).select(
                    "arrived_at", "line"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _keep_late_lines(self, lines: DataFrame, batch_id: int) -> None:
        # Windows were evicted by the previous batch's watermark, which uses event times from before that batch.
        _, max_event_time = get_time_range(self._clock.read(before=batch_id - 1))
        windows = lines.select(
            "*",
            words.sliding_window(self._size, self.interval)["end"].alias("window_end"),
        )
        late_lines = windows.filter(
            F.col("window_end") <= add_duration(max_event_time, -self._lateness)
        )
        self.rejected.write(late_lines.withColumn("reason", F.lit("late")), batch_id)
        event_times = lines.select("arrived_at").union(
            self._clock.read(before=batch_id)
        )
        self._clock.replace(
            event_times.agg(F.max("arrived_at").alias("arrived_at")), batch_id
        )

    def _count(self, lines: DataFrame) -> DataFrame:
        return words.count_per_window(
            _drop_null_lines(lines), "line", self._size, self.interval
        )


class RunningLineTotals(StreamJob):
    """Maintain a running count per distinct line and write a full snapshot after each micro-batch."""

    state_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = KeyedTable(
            spark, self.output / "totals", "line string, total bigint"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return _drop_null_lines(stream).groupBy("line").agg(F.count("*").alias("total"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.replace(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class RunningLineUpdates(StreamJob):
    """Emit each record with the running count of its line. Lines with no new records produce no output.

    The state store holds one total per line, updated using map-side aggregation. Each micro-batch then numbers
    its records backwards from their line's new total, spreading the records of a hot key across many tasks.
    """

    state_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.updates = AppendTable(
            spark,
            self.output / "updates",
            "line_id bigint, line string, running_total bigint",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        line_id = (
            F.col("line_id")
            if "line_id" in stream.columns
            else F.lit(None).cast("bigint")
        )
        records = _drop_null_lines(stream).select(
            line_id.alias("line_id"), "arrived_at", "line"
        )
        return records.unionByName(
            records.groupBy("line").agg(F.count("*").alias("total")),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A line's total row has a null timestamp and sorts first; each following record subtracts one.
        delta = F.coalesce(F.col("total") + 1, F.lit(-1))
        newest_first = [F.desc_nulls_first("arrived_at"), F.desc("line_id")]
        running_totals = running_sum(
            batch, "running_total", delta, ["line"], newest_first
        )
        self.updates.write(running_totals.filter(F.col("total").isNull()), batch_id)

    def result(self) -> DataFrame:
        return self.updates.read()


class LatestWordCounts(StreamJob):
    """Upsert one cell per word with its count from the latest interval in which it occurred."""

    interval = timedelta(seconds=2)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "row_key string, family string, qualifier string, version_ms bigint, cell_value bigint"
        self.cells = KeyedTable(
            spark, self.output / "cells", schema, cells.latest_counts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if words.explode_words(batch, drop_empty=True).isEmpty():
            return
        counts = words.count_words_per_interval(batch, self.interval).filter(
            F.col("word") != ""
        )
        cell_updates = counts.select(
            F.col("word").alias("row_key"),
            F.lit(cells.COUNT_FAMILY).alias("family"),
            F.lit(cells.COUNT_QUALIFIER).alias("qualifier"),
            F.unix_millis("batch_start").alias("version_ms"),
            F.col("occurrences").alias("cell_value"),
        )
        self.cells.upsert(cells.latest_counts(cell_updates), batch_id)

    def result(self) -> DataFrame:
        return self.cells.read()


class FrequentWords(StreamJob):
    """Track heavy hitters (words with at least ``share`` of all occurrences) using bounded state.

    There are no false negatives. Estimates never overcount, and undercount by at most ``error`` of all occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        share: float = 1 / 1000,
        error: float = 1 / 5000,
    ):
        super().__init__(spark, output)
        self.summary = KeyedTable(spark, self.output / "summary", words.SUMMARY_SCHEMA)
        self._share = share
        self._counters = math.ceil(1 / error)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.summary.replace(
            words.update_summary(
                self.summary.read(before=batch_id), batch, self._counters
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return words.frequent_words(self.summary.read(), self._share, self._counters)
