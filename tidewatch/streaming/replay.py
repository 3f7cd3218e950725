"""Replay stored tables through a streaming job, for backfills and for testing rule changes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import add_duration
from tidewatch.operators.aggregates import get_time_range
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.layout import get_shuffle_partitions
from tidewatch.session import overridden, new_scratch_path
from tidewatch.sources.feeds import union_streams, stream_folder
from tidewatch.sources.filesystem import Folder
from tidewatch.streaming.job import StreamJob

MIN_LOADS = 2
# Index of the load that is already in the source folder when the job subscribes, and is therefore skipped.
BACKLOG = -1
SUBSCRIPTION_DELAY = timedelta(days=7)
# Each load is one micro-batch, which jobs may cache, so its size scales with the cluster rather than the table.
_ROWS_PER_CORE = 2_000_000
_BYTES_PER_PARTITION = 8 * 2**20
_ROW_GROUP_BYTES = 2 * 2**20
# With artifact isolation enabled, every query start would recompile its code and launch new Python workers.
_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

Job = TypeVar("Job", bound=StreamJob)


def _load_count(df: DataFrame, row_count: int, at_least: int) -> int:
    return max(
        at_least,
        math.ceil(
            row_count
            / (df.sparkSession.sparkContext.defaultParallelism * _ROWS_PER_CORE)
        ),
    )


def _compute_load_index(
    value: Column, min_value: Column, max_value: Column, num_loads: int
) -> Column:
    fraction = F.try_divide(
        value.cast("double") - min_value, max_value.cast("double") - min_value
    )
    return F.least(F.floor(fraction * num_loads), F.lit(num_loads - 1))


def assign_loads_by_arrival(df: DataFrame, at_least: int = MIN_LOADS) -> DataFrame:
    """Assign a 0-based ``load`` index by splitting the ``arrived_at`` range into equal-width buckets."""
    arrival_us = F.unix_micros("arrived_at")
    row_count, min_us, max_us = df.agg(
        F.count("*"), F.min(arrival_us), F.max(arrival_us)
    ).first()
    return df.withColumn(
        "load",
        _compute_load_index(
            arrival_us,
            F.lit(min_us),
            F.lit(max_us),
            _load_count(df, row_count, at_least),
        ),
    )


def assign_loads_after_delay(df: DataFrame, delay: timedelta) -> DataFrame:
    """Assign loads for a job subscribing ``delay`` after the first arrival. Rows up to then get :data:`BACKLOG`."""
    is_new = F.col("arrived_at") > add_duration(get_time_range(df)[0], delay)
    return assign_loads_by_arrival(df.filter(is_new)).union(
        df.filter(~is_new).withColumn("load", F.lit(BACKLOG))
    )


def assign_loads_by_offset(topic: DataFrame, at_least: int = MIN_LOADS) -> DataFrame:
    """Assign a ``load`` index that preserves offset order within each topic partition."""
    bounds = topic.groupBy("partition_no").agg(
        F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last")
    )
    load = _compute_load_index(
        F.col("msg_offset"),
        F.col("_first"),
        F.col("_last"),
        _load_count(topic, topic.count(), at_least),
    )
    return topic.join(prepare_lookup_table(bounds), "partition_no").select(
        *topic.columns, load.alias("load")
    )


def _build_stream_settings(df: DataFrame, input_bytes: int) -> dict[str, str]:
    """Build settings for a short-lived stream. State partitions are never coalesced, so size them to the input."""
    partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _BYTES_PER_PARTITION,
    )
    return {
        **_ARTIFACT_ISOLATION_SETTINGS,
        "spark.sql.shuffle.partitions": str(
            min(partitions, get_shuffle_partitions(df))
        ),
    }


def drain(stream: DataFrame, make_job: Callable[[str], Job]) -> Job:
    """Run an order-independent job over all available data in ``stream``, without copying the input."""
    root = new_scratch_path(stream.sparkSession, "drain")
    job = make_job(f"{root}/output")
    with overridden(stream.sparkSession, _ARTIFACT_ISOLATION_SETTINGS):
        query = job.start(stream, f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return job


def replay(
    tables: DataFrame | Sequence[DataFrame],
    make_job: Callable[[str], Job],
    redeliver: bool = False,
) -> Job:
    """Stream one or more tables together through the job built by ``make_job(output)``, and return the job.

    Each table is moved into a source folder one ``load`` at a time, or split by arrival time if it lacks that column.
    After each load the query stops, and a new job resumes from the checkpoint. With ``redeliver``, the new job
    first reprocesses the previous batch, simulating a failure just before Spark commits a batch.
    """
    tables = [tables] if isinstance(tables, DataFrame) else tables
    spark = tables[0].sparkSession
    streams = []
    sources_by_load = defaultdict(list)
    root = Folder(spark, new_scratch_path(spark, "replay"))
    for source, table in enumerate(tables):
        with_load = table if "load" in table.columns else assign_loads_by_arrival(table)
        # A load may come from only a few partitions. Small row groups let all cores read it in parallel.
        writer = with_load.write.partitionBy("load").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(root / f"waiting/{source}")
        root.create(f"inbox/{source}")
        streams.append(
            stream_folder(
                spark, root / f"inbox/{source}", with_load.drop("load").schema
            )
        )
        for path in root.names(f"waiting/{source}"):
            sources_by_load[int(path.removeprefix("load="))].append(source)
    settings = _build_stream_settings(tables[0], root.total_bytes())

    job, last_inputs = None, []
    for load, sources in sorted(sources_by_load.items()):
        job = make_job(root / "output")
        if redeliver and last_inputs:
            retry_dfs = [
                spark.read.schema(streams[source].schema).parquet(root / path)
                for source, path in last_inputs
            ]
            job.process(
                union_streams(retry_dfs), sorted(sources_by_load).index(load) - 1
            )
        last_inputs = [(source, f"inbox/{source}/{load}") for source in sources]
        for source, path in last_inputs:
            root.rename(f"waiting/{source}/load={load}", path)
        with overridden(spark, settings):
            if load == BACKLOG:
                job.subscribe(union_streams(streams), root / "checkpoint")
                last_inputs = []
                continue
            query = job.start(
                union_streams(streams), root / "checkpoint", available_now=True
            )
        query.awaitTermination()
    # The inbox holds only this call's temporary copy of the tables, which is no longer needed.
    root.remove("inbox")
    return job or make_job(root / "output")
