"""Queries for log triage and error rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.logs import compute_error_rates, parse_logs
from tidewatch.sources.feeds import stream_table
from tidewatch.sources.tables import read_table
from tidewatch.streaming.logs import FolderTail, LogTriage
from tidewatch.streaming.replay import (
    SUBSCRIPTION_DELAY,
    drain,
    assign_loads_after_delay,
    replay,
)


def log_triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log files and return the table of warnings and errors."""
    return drain(
        stream_table(spark, data_dir, "log_lines"),
        lambda output: LogTriage(spark, output),
    ).result()


def folder_tail_stream(
    spark: SparkSession, data_dir: str, delay: timedelta = SUBSCRIPTION_DELAY
) -> DataFrame:
    """Return the lines of log files that arrive after the job subscribes.

    The job subscribes ``delay`` (one week by default) after the first file arrives.
    """
    lines = read_table(spark, data_dir, "log_lines")
    file_arrival_times = prepare_lookup_table(
        lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    )
    file_lines = lines.drop("arrived_at").join(file_arrival_times, "file_name")
    return replay(
        assign_loads_after_delay(file_lines, delay),
        lambda output: FolderTail(spark, output),
    ).result()


def log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, warning and error counts and the error rate per day and method."""
    return compute_error_rates(parse_logs(read_table(spark, data_dir, "log_lines")))
