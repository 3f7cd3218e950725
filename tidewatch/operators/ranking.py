"""Row numbers and running sums over groups too large for a single task.

A window function processes each group in one task. These operators range-partition the rows by sort order instead,
sum each partition independently, and add the total of the preceding partitions as an offset. The partitions are
materialized because their boundaries are sampled and would change if recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.operators.layout import ROWS_PER_TASK, max_hot_keys
from tidewatch.session import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Order, **extra_cols: Column
) -> DataFrame:
    """Range-partition, sort and materialize ``df``, adding ``_range`` (partition ID), ``_group`` and ``extra_cols``."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    group_key = F.struct(*keys) if keys else F.lit(0)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_group": group_key, **extra_cols}
        )
    )


def _add_partition_offsets(
    partial_sums: DataFrame, sum_col: str, partitioned: DataFrame
) -> DataFrame:
    """Offset ``sum_col`` by the group's ``_step`` total from the preceding range partitions."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy("_range", "_group")
        .agg(F.sum("_step").alias("_step"))
        .select(
            "_range", "_group", F.sum("_step").over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partial_sums.join(F.broadcast(offsets), ["_range", "_group"], "left")
        .withColumn(sum_col, F.col(sum_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_range", "_group", "_step", "_carried")
    )


def _cumulative_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_partitioned_running_sum(
    df: DataFrame, output_col: str, value: Column, keys: Sequence[str], order_by: Order
) -> DataFrame:
    partitioned = _range_partition(df, keys, order_by, _step=value)
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_range"
    )
    partial_sums = repartitioned.withColumn(
        output_col, F.sum("_step").over(_cumulative_window([*keys, "_range"], order_by))
    )
    return _add_partition_offsets(partial_sums, output_col, partitioned)


def running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Order,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` as ``output_col``, per key or globally if ``keys`` is empty.

    Only hot keys (more than ``rows_per_task`` rows) are range-partitioned; the rest use a regular window.
    ``df`` is scanned more than once, so it should be cached or cheap to recompute.
    """
    if not keys:
        return _range_partitioned_running_sum(df, output_col, value, keys, order_by)
    key_hash = F.xxhash64(*keys)
    hot_key_counts = df.groupBy(key_hash).count().filter(F.col("count") > rows_per_task)
    hot_hashes = [
        row[0] for row in hot_key_counts.orderBy(F.desc("count")).take(max_hot_keys(df))
    ]
    cold_sums = df.filter(~key_hash.isin(hot_hashes)).withColumn(
        output_col, F.sum(value).over(_cumulative_window(keys, order_by))
    )
    return (
        cold_sums.union(
            _range_partitioned_running_sum(
                df.filter(key_hash.isin(hot_hashes)), output_col, value, keys, order_by
            )
        )
        if hot_hashes
        else cold_sums
    )


def add_global_row_number(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Add a 1-based global row number as ``output_col``. The output partitions follow the same sort order."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned = _range_partition(
        df, [], order_by, _step=F.lit(1), **{output_col: local_row_number}
    )
    return _add_partition_offsets(partitioned, output_col, partitioned)


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values for each key.

    Unlike Spark's built-in median, this never buffers all of a key's values in one task.
    """
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    totals = materialize(
        value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_total"))
    )
    cumulative_counts = materialize(
        running_sum(value_counts, "_end", F.col("_copies"), keys, [value_col])
    ).join(totals, list(keys))
    # The midpoint falls within one run of equal values, or on the boundary between two.
    spans_midpoint = F.col("_total").between(
        2 * (F.col("_end") - F.col("_copies")), 2 * F.col("_end")
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def top_per_key(
    df: DataFrame, keys: Order, order_by: Order, count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles ``count`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def take_smallest(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the ``count`` smallest rows without a full sort, with a 1-based row number in ``place``."""
    other_cols = [name for name in df.columns if name not in order_by]
    smallest = df.orderBy(*order_by).limit(count)
    return (
        smallest.agg(
            F.sort_array(F.collect_list(F.struct(*order_by, *other_cols))).alias("rows")
        )
        .select(F.posexplode("rows").alias("position", "row"))
        .select(
            (F.col("position") + 1).alias("place"),
            *[f"row.{name}" for name in df.columns],
        )
    )
