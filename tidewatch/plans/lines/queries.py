"""Queries for word counts, line counts and topic offsets over text lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import add_duration
from tidewatch.operators import offsets, words
from tidewatch.operators.aggregates import get_time_range
from tidewatch.session import new_scratch_path
from tidewatch.sources.exports import write_table
from tidewatch.sources.feeds import stream_table
from tidewatch.sources.tables import read_table
from tidewatch.streaming import lines, topics
from tidewatch.streaming.job import StreamJob
from tidewatch.streaming.replay import (
    drain,
    assign_loads_by_arrival,
    assign_loads_by_offset,
    replay,
)

log = logging.getLogger(__name__)

OUTAGE_DURATION = timedelta(minutes=10)
WATERMARK_DELAY = timedelta(seconds=30)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _read_timestamped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines without IDs or offsets, as a socket or text file source would provide them."""
    return _read_lines(spark, data_dir).select("arrived_at", "line")


def _replay_job(df: DataFrame, job_class: type[StreamJob]) -> DataFrame:
    return replay(df, lambda output: job_class(df.sparkSession, output)).result()


def _run_on_unordered_stream(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob]
) -> DataFrame:
    stream = stream_table(spark, data_dir, "text_lines").select("arrived_at", "line")
    return drain(stream, lambda output: job_class(spark, output)).result()


def count_text_words(lines_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word and log the number of input lines."""
    log.info("Counting the words of %d lines", lines_df.count())
    return words.count_words(lines_df)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return count_text_words(_read_lines(spark, data_dir))


def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency."""
    return words.rank_words(words.count_words(_read_lines(spark, data_dir)))


def topic_replay_from_offsets(
    spark: SparkSession,
    data_dir: str,
    to_beginning: Sequence[int] = (),
    to_end: Sequence[int] = (),
) -> DataFrame:
    """Return the records a consumer reads when resuming from its committed offsets after a ten-minute outage."""
    topic = _read_lines(spark, data_dir)
    _, now = get_time_range(topic)
    next_offsets = offsets.get_next_offsets(
        topic.filter(F.col("arrived_at") < add_duration(now, -OUTAGE_DURATION))
    )
    committed_offsets = write_table(next_offsets, new_scratch_path(spark, "offsets"))
    backlog = offsets.read_from_offsets(
        topic, offsets.seek(committed_offsets, topic, to_beginning, to_end)
    )
    return backlog.select("partition_no", "msg_offset", "start_offset", "line")


def socket_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line stream per one-second window."""
    return _run_on_unordered_stream(spark, data_dir, lines.LiveWordCount)


def folder_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per three-second window, saving the results as both text and typed records."""
    return _replay_job(_read_timestamped_lines(spark, data_dir), lines.SavedWordCount)


def sliding_line_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each line over a 20-second window that slides every 10 seconds."""
    return _run_on_unordered_stream(spark, data_dir, lines.SlidingLineCounts)


def closed_window_counts_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return finalized sliding window counts, each written once after the watermark passes the window end."""
    job = replay(
        _read_timestamped_lines(spark, data_dir),
        lambda output: lines.SlidingLineCounts(spark, output, lateness),
    )
    return job.result()


def running_line_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total for each distinct line, as emitted after the last batch."""
    return _replay_job(
        assign_loads_by_arrival(_read_timestamped_lines(spark, data_dir), 3),
        lines.RunningLineTotals,
    )


def running_line_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each record's line, up to and including that record."""
    return _replay_job(
        _read_lines(spark, data_dir).select("line_id", "arrived_at", "line"),
        lines.RunningLineUpdates,
    )


def word_count_cells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cell per word with its count from the latest two-second window in which it occurred."""
    return _run_on_unordered_stream(spark, data_dir, lines.LatestWordCounts)


def frequent_words_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all occurrences, using 5,000 counters."""
    return _replay_job(_read_timestamped_lines(spark, data_dir), lines.FrequentWords)


def resumable_word_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words per three-second window with a job that stops midway and resumes from its offsets."""
    return _replay_job(
        assign_loads_by_offset(_read_lines(spark, data_dir)), topics.WordRanking
    )


def topic_offset_ranges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range consumed from each partition per three-second window."""
    return _replay_job(
        _read_lines(spark, data_dir).select("arrived_at", "partition_no", "msg_offset"),
        topics.OffsetRanges,
    )
