"""Validity intervals (SCD Type 2) for versioned dimensions that are reloaded at a fixed interval.

Modeling reloads as data makes their effect depend on each record's arrival time rather than on when a
micro-batch happened to run, so processing a backlog or restarting gives the same results as a live run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import next_boundary


def add_validity_intervals(
    versions: DataFrame,
    key_col: str,
    version_col: str,
    saved_at_col: str,
    reload_interval: timedelta,
) -> DataFrame:
    """Add ``valid_from`` and the exclusive ``valid_to``, which is null until a version is superseded.

    Each reload selects the highest ``version_col`` saved so far for each key. Versions never selected are dropped.
    """
    later_versions_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc(version_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn(
            "valid_from", next_boundary(F.col(saved_at_col), reload_interval)
        )
        .withColumn("valid_to", F.min("valid_from").over(later_versions_window))
        .filter(is_valid_at(F.col("valid_from")))
    )


def is_valid_at(timestamp: Column) -> Column:
    """Check whether ``timestamp`` falls in ``[valid_from, valid_to)``. A null bound is treated as unbounded."""
    return F.coalesce(F.col("valid_from") <= timestamp, F.lit(True)) & F.coalesce(
        timestamp < F.col("valid_to"), F.lit(True)
    )
