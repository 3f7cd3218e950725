"""Streaming jobs that track their own offsets in a partitioned topic.

Partitions advance independently, so a micro-batch may add to intervals that are already stored. These jobs
recompute those intervals from the stored and new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import offsets, words
from tidewatch.operators.aggregates import latest, sum_by_key, get_time_range
from tidewatch.sources.folders import KeyedTable
from tidewatch.streaming.job import StreamJob, cached


class _TopicJob(StreamJob):
    """Base class for jobs that store one row per interval and ``key``, plus each partition's next offset."""

    def __init__(
        self, spark: SparkSession, output: str, name: str, schema: str, key: str
    ):
        super().__init__(spark, output)
        self.offsets = KeyedTable(
            spark, self.output / "offsets", offsets.OFFSETS_SCHEMA
        )
        self._table = KeyedTable(
            spark,
            self.output / name,
            f"{schema}, version bigint",
            lambda df: latest(df, ["batch_start", key], ["version"]),
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("version")

    def _reopened(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Read stored rows from the earliest interval in ``new_rows`` onward, skipping older files by statistics."""
        min_batch_start, _ = get_time_range(new_rows, "batch_start")
        return self._table.read(before=batch_id).filter(
            F.col("batch_start") >= min_batch_start
        )

    def _store(
        self, output_rows: DataFrame, consumed_records: DataFrame, batch_id: int
    ) -> None:
        """Upsert the output first, then commit the offsets of all partitions atomically."""
        self._table.upsert(
            output_rows.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id
        )
        self.offsets.replace(
            offsets.advance_offsets(
                self.offsets.read(before=batch_id), consumed_records
            ),
            batch_id,
        )


class WordRanking(_TopicJob):
    """Rank words within each interval, skipping records below their partition's committed offset."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark,
            output,
            "ranking",
            f"{words.INTERVAL_COUNTS_SCHEMA}, word_rank bigint",
            "word",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = offsets.read_from_offsets(
            batch, self.offsets.read(before=batch_id)
        )
        if new_records.isEmpty():
            return
        with cached(
            words.count_words_per_interval(new_records, self.interval)
        ) as new_counts:
            counts = new_counts.union(
                self._reopened(new_counts, batch_id).select(*new_counts.columns)
            )
            ranked = words.rank_words(
                sum_by_key(counts, ["batch_start", "word"], "occurrences"),
                ["batch_start"],
            )
            self._store(ranked, batch, batch_id)


class OffsetRanges(_TopicJob):
    """Record the offset range consumed from each partition in each interval."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "ranges", offsets.RANGES_SCHEMA, "partition_no")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            offsets.summarize_offsets_per_interval(batch, self.interval)
        ) as summary:
            stored = self._reopened(summary, batch_id)
            candidate_starts = self.offsets.read(before=batch_id).union(
                stored.select("partition_no", "from_offset")
            )
            starts = candidate_starts.groupBy("partition_no").agg(
                F.min("next_offset").alias("next_offset")
            )
            self._store(
                offsets.offset_ranges(
                    summary.union(stored.select(*summary.columns)), starts
                ),
                batch,
                batch_id,
            )
