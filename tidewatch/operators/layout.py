"""Helpers for controlling partitioning and avoiding recomputation of expensive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is treated as a hot key.
ROWS_PER_TASK = 20_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_hot_keys(rows: DataFrame) -> int:
    """Return the maximum number of hot keys to split. Any other key is under a quarter of an average partition."""
    return 4 * get_shuffle_partitions(rows)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan before expensive text processing, only if it would leave at least half the cores idle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= 4 * num_cores:
        # With this few splits, most may be empty: they have no row group or fall outside the time range being read.
        num_partitions = rows.select(F.spark_partition_id()).distinct().count()
    return rows if num_partitions > num_cores / 2 else rows.repartition(num_cores)


def assign_balanced_shards(rows: DataFrame, num_shards: int) -> DataFrame:
    """Repartition rows round-robin and add each row's partition id as ``shard_no``."""
    return rows.repartition(num_shards).withColumn("shard_no", F.spark_partition_id())


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` before a partitioned write to reduce the file count. Skewed values are split."""
    return rows.hint("rebalance", F.col(column))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive columns only once when later steps filter on them.

    Catalyst pushes such a predicate down by inlining the expression. It is then evaluated twice, the first time
    before :func:`spread` repartitions. A single-row generator acts as a barrier to predicate pushdown.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )


def sample_by_id(
    rows: DataFrame, id_column: str, fraction: float, seed: int
) -> DataFrame:
    """Take a Bernoulli sample that depends only on the seed and ids, not on partitioning or task retries."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11)
    return rows.filter(id_hash < int(fraction * 2**53))
