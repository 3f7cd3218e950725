"""Parsing and analysis of application logs with tab-separated level, method and content fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import utc_date
from tidewatch.operators.delimited import parse_delimited

# The log levels that need attention, exactly as applications write them.
ERROR = "[error]"
WARNING = "[warn]"


def parse_logs(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ``log_level``, ``method`` and ``content``. ``reason`` is "short" if fields are missing."""
    return parse_delimited(lines, "line", "\t", ["log_level", "method", "content"])


def filter_by_level(
    logs: DataFrame, levels: Sequence[str] = (ERROR, WARNING)
) -> DataFrame:
    """Return the parsed log lines whose level exactly matches one of ``levels``."""
    filtered = logs.filter(F.col("log_level").isin(*levels))
    return filtered.select("file_name", "line_no", "log_level", "method", "content")


def compute_error_rates(logs: DataFrame) -> DataFrame:
    """Compute well-formed line, warning and error counts and the error rate per UTC day and method."""
    error_count = F.count_if(F.col("log_level") == ERROR)
    return (
        logs.filter(F.col("reason").isNull())
        .groupBy(utc_date(F.col("arrived_at")).alias("log_date"), "method")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("log_level") == WARNING).alias("warnings"),
            error_count.alias("errors"),
            (error_count / F.count("*")).alias("error_rate"),
        )
    )
