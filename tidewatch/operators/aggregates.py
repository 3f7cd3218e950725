"""General-purpose aggregations. Each uses partial aggregation before the shuffle to avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import instant


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, preserving any nulls in that row."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def sum_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def collect_copies(value_col: str, repeat_count: Column) -> Column:
    """Aggregate a group's non-null values into an ascending array, repeating each ``repeat_count`` times."""
    value_with_count = F.when(
        F.col(value_col).isNotNull(),
        F.struct(
            F.col(value_col).alias("value"), repeat_count.cast("int").alias("copies")
        ),
    )
    return F.flatten(
        F.transform(
            F.sort_array(F.collect_list(value_with_count)),
            lambda x: F.array_repeat(x.value, x.copies),
        )
    )


def collect_sorted_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each key's values into an ascending array, keeping duplicates.

    Duplicates are shuffled as (value, count) pairs and only expanded in the output row. That row must still
    hold the full array, so use this when the array is the final result, not as a step towards a total.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    return counts_df.groupBy(*keys).agg(
        collect_copies(value_col, F.col("_copies")).alias(value_col)
    )


def log_product(df: DataFrame, factor: Column) -> DataFrame:
    """Compute the product of the non-null factors as a sign and a base-10 logarithm to avoid overflow.

    The logarithms are summed as decimals, so the result does not depend on row order.
    """
    value = F.col("_factor")
    has_zero = F.count_if(value == 0) > 0
    sign = F.when(has_zero, 0).when(F.count_if(value < 0) % 2 == 1, -1).otherwise(1)
    log_magnitude = F.sum(F.log10(F.abs(value)).cast("decimal(28,17)")).cast("double")
    return df.select(factor.cast("double").alias("_factor")).agg(
        F.count(value).alias("factors"),
        sign.alias("product_sign"),
        F.when(~has_zero, F.coalesce(log_magnitude, F.lit(0.0))).alias(
            "log10_magnitude"
        ),
    )


def get_time_range(
    df: DataFrame, time_col: str = "arrived_at"
) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals usable for scan pruning. Both are null if ``df`` is empty."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return instant(min_micros), instant(max_micros)
