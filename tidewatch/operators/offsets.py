"""Consumer offsets for a partitioned topic, tracked as a table of ``partition_no`` and ``next_offset``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import interval_start
from tidewatch.operators.joins import prepare_lookup_table

OFFSETS_SCHEMA = "partition_no int, next_offset bigint"
RANGES_SCHEMA = "batch_start timestamp, partition_no int, from_offset bigint, until_offset bigint, messages bigint"


def get_next_offsets(records: DataFrame) -> DataFrame:
    """Return the next offset to read in each partition after consuming ``records``."""
    return records.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def advance_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Advance ``offsets`` past ``records``. Offsets never decrease, and partitions with no records are unchanged."""
    combined = get_next_offsets(records).unionByName(offsets)
    return combined.groupBy("partition_no").agg(
        F.max("next_offset").alias("next_offset")
    )


def seek(
    offsets: DataFrame,
    topic: DataFrame,
    to_beginning: Sequence[int] = (),
    to_end: Sequence[int] = (),
) -> DataFrame:
    """Return ``offsets`` with the given partitions reset to the beginning or the end of ``topic``."""
    partition = F.col("partition_no")
    unchanged = offsets.filter(~partition.isin([*to_beginning, *to_end]))
    return unchanged.unionByName(
        get_next_offsets(topic.filter(partition.isin(list(to_end))))
    )


def read_from_offsets(topic: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records at or after their partition's ``start_offset``, which defaults to 0 if none is stored."""
    start_offset = F.coalesce("next_offset", F.lit(0))
    with_offsets = topic.join(
        prepare_lookup_table(offsets), "partition_no", "left"
    ).withColumn("start_offset", start_offset)
    return with_offsets.filter(F.col("msg_offset") >= F.col("start_offset")).drop(
        "next_offset"
    )


def summarize_offsets_per_interval(
    records: DataFrame, interval: timedelta
) -> DataFrame:
    """Compute the number of ``messages`` and the exclusive end offset per ``batch_start`` and partition."""
    return records.groupBy(
        interval_start(F.col("arrived_at"), interval).alias("batch_start"),
        "partition_no",
    ).agg(
        (F.max("msg_offset") + 1).alias("until_offset"), F.count("*").alias("messages")
    )


def offset_ranges(summaries: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert per-interval summaries into contiguous offset ranges starting from ``offsets``.

    The window processes one row per interval and partition, regardless of the partition's message count.
    """
    intervals = summaries.groupBy("batch_start", "partition_no").agg(
        F.max("until_offset").alias("until_offset"), F.sum("messages").alias("messages")
    )
    preceding_window = (
        Window.partitionBy("partition_no")
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.join(offsets, "partition_no", "left")
        .withColumn(
            "from_offset",
            F.greatest(F.max("until_offset").over(preceding_window), "next_offset"),
        )
        .withColumn("until_offset", F.greatest("from_offset", "until_offset"))
        .fillna({"from_offset": 0})
        .select(
            "batch_start", "partition_no", "from_offset", "until_offset", "messages"
        )
    )
