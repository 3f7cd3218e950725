"""Scalable joins: size-checked broadcasts, salted joins for skewed keys, cogroups and tiled cross joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.aggregates import collect_copies, collect_sorted_values
from tidewatch.operators.layout import (
    ROWS_PER_TASK,
    max_hot_keys,
    get_shuffle_partitions,
)
from tidewatch.operators.ranking import running_sum
from tidewatch.session import materialize, new_scratch_path, store

BROADCAST_SETTING = "spark.tidewatch.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

T = TypeVar("T")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a materialized copy of ``df`` and whether its measured size is within the broadcast threshold."""
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return materialized, size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a dimension table for joins. It is broadcast if small enough, and shuffled otherwise."""
    materialized, can_broadcast = _materialize_and_check_size(df)
    return F.broadcast(materialized) if can_broadcast else materialized


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the broadcast threshold."""
    materialized, can_broadcast = _materialize_and_check_size(df)
    return materialized.toArrow() if can_broadcast else None


def share_with_tasks(df: DataFrame, build: Callable[[pa.Table], T]) -> Callable[[], T]:
    """Return a getter that gives tasks ``build(df)``, such as a compiled dictionary, cached per Python worker.

    For a small input, the result is built on the driver and broadcast. A larger input is never collected: it is
    written to shared storage and each worker builds from there. Either way the result must fit in worker memory.
    """
    spark = df.sparkSession
    table = collect_if_small(df)
    path = new_scratch_path(spark, "shared")
    if table is None:
        store(df, path)
    cache = spark.sparkContext.broadcast([] if table is None else [build(table)])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build(pq.read_table(path)))
        return cache.value[0]

    return get_or_build


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Find the top keys whose join output exceeds ``rows_per_task`` rows, with their larger side and salt count."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    estimated_rows = F.greatest(left_count, F.lit(1.0)) * F.greatest(
        right_count, F.lit(1.0)
    )
    num_salts = F.least(
        F.ceil(F.col("_work") / rows_per_task), F.lit(4 * get_shuffle_partitions(left))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            estimated_rows.alias("_work"),
            (left_count >= right_count).alias("_left_larger"),
        )
        .filter(F.col("_work") > rows_per_task)
        .orderBy(F.desc("_work"))
        .limit(max_hot_keys(left))
        .select(*keys, "_left_larger", num_salts.cast("int").alias("_parts"))
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], side: str
) -> DataFrame:
    """Hash a hot key's rows across its salts if this is its larger side, otherwise replicate them to every salt."""
    is_larger_side = F.col("_left_larger") == (side == "left")
    salts = (
        F.when(is_larger_side, F.array(F.pmod(F.hash(*df.columns), F.col("_parts"))))
        .when(~is_larger_side, F.sequence(F.lit(0), F.col("_parts") - 1))
        .otherwise(F.array(F.lit(0)))
    )
    is_replicated = F.coalesce(~is_larger_side, F.lit(False))
    salted = df.join(hot_keys, list(keys), "left").select(
        *df.columns,
        is_replicated.alias(f"_{side}_copied"),
        F.explode(salts).alias("_salt"),
    )
    # A small input can produce a large join output, so AQE must not coalesce the salted partitions.
    return salted.repartition(get_shuffle_partitions(df), *keys, "_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot keys to split their work across tasks.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``. Unlike adaptive query execution (AQE), this handles
    skew in a full join or in a side derived from an aggregation. The hottest keys are salted and all others,
    each well below one partition's workload, are joined as usual. The salt is a hash of the whole row, which
    is deterministic across retries, so keep an id column on rows that may otherwise be identical.
    """
    hot_key_table = _find_hot_keys(left, right, keys, rows_per_task).toArrow()
    if hot_key_table.num_rows == 0:
        return left.join(right, list(keys), how)
    hot_keys = F.broadcast(left.sparkSession.createDataFrame(hot_key_table))
    joined = _salt_hot_keys(left, hot_keys, keys, "left").join(
        _salt_hot_keys(right, hot_keys, keys, "right"), [*keys, "_salt"], how
    )
    # A replicated row always matches under some salt, so its unmatched replicas are not real outer join rows.
    is_matched = F.col("_left_copied").isNotNull() & F.col("_right_copied").isNotNull()
    should_keep = is_matched | ~F.coalesce("_left_copied", "_right_copied")
    return joined.filter(should_keep).drop("_salt", "_left_copied", "_right_copied")


def cogroup(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str
) -> DataFrame:
    """Return one row per key on either side, with each side's values as a sorted array (empty if it has none)."""
    joined = collect_sorted_values(left, [key], left_value).join(
        collect_sorted_values(right, [key], right_value), key, "full"
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in (left_value, right_value)}
    )


def cogroup_paginated(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    page_size: int,
) -> DataFrame:
    """Like :func:`cogroup`, but paginate the arrays by ``page_no`` for groups too large for one row."""
    combined = left.select(key, F.lit(True).alias("_left"), left_value).unionByName(
        right.select(key, F.lit(False).alias("_left"), right_value),
        allowMissingColumns=True,
    )
    value_columns = [left_value, right_value]
    # A sort cannot break ties between duplicate values, so encode them as a single run that may span pages.
    value_counts = materialize(
        combined.groupBy(*combined.columns).agg(F.count("*").alias("_copies"))
    )
    runs = running_sum(
        value_counts, "_end", F.col("_copies"), [key, "_left"], value_columns
    )
    start = F.col("_end") - F.col("_copies")
    end = F.col("_end")
    page_no = F.col("page_no")
    paged_runs = runs.withColumn(
        "page_no",
        F.explode(F.sequence(F.floor(start / page_size) + 1, F.ceil(end / page_size))),
    )
    count_on_page = F.least(end, page_no * page_size) - F.greatest(
        start, (page_no - 1) * page_size
    )
    return paged_runs.groupBy(key, "page_no").agg(
        *[collect_copies(name, count_on_page).alias(name) for name in value_columns]
    )


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``left`` and ``right``, for reports that must include zero counts.

    Both sides are hashed into buckets and joined on the bucket pair (tile), so every task builds part of the result.
    """
    num_buckets = int(get_shuffle_partitions(left) ** 0.5) + 1

    def assign_tiles(
        df: DataFrame, bucket_column: str, replica_column: str
    ) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.hash(*df.columns), num_buckets).alias(bucket_column),
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
                replica_column
            ),
        )

    # The inputs are small relative to the output, so AQE must not coalesce their partitions.
    left_tiles = assign_tiles(left, "_x", "_y").repartition(
        get_shuffle_partitions(left), "_x", "_y"
    )
    return left_tiles.join(assign_tiles(right, "_y", "_x"), ["_x", "_y"]).drop(
        "_x", "_y"
    )
