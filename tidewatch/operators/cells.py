"""Wide-column data as a long table with one row per cell.

A delete is stored as a tombstone version rather than applied by removing the row. That way a late put with an
older version cannot restore the cell, and loads are idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import strict_integer
from tidewatch.operators.aggregates import latest
from tidewatch.operators.joins import salted_join
from tidewatch.session import store

CELL_KEY = ["row_key", "family", "qualifier"]
VERSION_SCHEMA = """
    row_key string, family string, qualifier string, version_ms bigint, request_id bigint,
    cell_value string, deleted boolean
"""

# The column family and qualifier that store counts, and the template for displaying a cell.
COUNT_FAMILY = "statistics"
COUNT_QUALIFIER = "cnt"
CELL_LINE_TEMPLATE = "rowkey:{row_key},列族:{family},列:{qualifier},值:{cell_value}"


def to_cell_versions(
    requests: DataFrame, ops: Sequence[str] = ("put", "delete")
) -> DataFrame:
    """Convert the requests with the given ``ops`` to cell versions."""
    filtered = requests.filter(F.col("op").isin(*ops))
    return filtered.select(
        *CELL_KEY,
        "version_ms",
        "request_id",
        "cell_value",
        (F.col("op") == "delete").alias("deleted"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each cell, breaking ties by the highest ``request_id``."""
    return latest(versions, CELL_KEY, ["version_ms", "request_id"])


def filter_live_cells(latest_versions: DataFrame) -> DataFrame:
    """Return the cells whose latest version is not a tombstone."""
    return latest_versions.filter(~F.col("deleted")).select(
        *CELL_KEY, "version_ms", "cell_value"
    )


def scan_family(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Pivot the cells in ``family`` to one row per row key, with a ``<family>_<qualifier>`` column per qualifier."""
    value_cols = [
        F.max(F.when(F.col("qualifier") == qualifier, F.col("cell_value"))).alias(
            f"{family}_{qualifier}"
        )
        for qualifier in qualifiers
    ]
    return cells.filter(F.col("family") == family).groupBy("row_key").agg(*value_cols)


def look_up_cells(get_requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the cell's version and value for each distinct get request."""
    # Store both sides because the join reads each twice, first to detect hot keys.
    joined = salted_join(
        store(get_requests.select("request_id", *CELL_KEY).distinct()),
        store(cells),
        CELL_KEY,
        "left",
    )
    return joined.select(
        "request_id",
        F.col("version_ms").isNotNull().alias("found"),
        "version_ms",
        "cell_value",
    )


def to_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """Unpivot non-key columns into one string cell per non-null value. Timestamps become epoch milliseconds."""

    def cast_to_string(name: str, data_type: str) -> Column:
        return (
            (F.unix_millis(name) if data_type == "timestamp" else F.col(name))
            .cast("string")
            .alias(name)
        )

    value_cols = [
        cast_to_string(name, data_type) for name, data_type in df.dtypes if name != key
    ]
    id_cols = [
        F.col(key).cast("string").alias("row_key"),
        F.lit(family).alias("family"),
    ]
    return df.unpivot(id_cols, value_cols, "qualifier", "cell_value").filter(
        F.col("cell_value").isNotNull()
    )


def extract_written_counts(requests: DataFrame) -> DataFrame:
    """Return distinct puts to the count family, with the value as ``amount`` (null if not a 32-bit integer)."""
    puts = requests.filter((F.col("op") == "put") & (F.col("family") == COUNT_FAMILY))
    amount = strict_integer(F.col("cell_value"), "int").alias("amount")
    return puts.select("request_id", "row_key", "qualifier", amount).distinct()


def sum_counts_per_cell(counts: DataFrame) -> DataFrame:
    """Return the ``total`` of all counts written to each cell, and how many puts were counted and skipped."""
    return counts.groupBy("row_key", "qualifier").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
        F.count("amount").alias("counted"),
        F.count_if(F.col("amount").isNull()).alias("skipped"),
    )


def latest_counts(cells: DataFrame) -> DataFrame:
    """Sum the partial counts per cell and version, then return the latest version of each cell."""
    version_totals = cells.groupBy(*CELL_KEY, "version_ms").agg(
        F.sum("cell_value").alias("cell_value")
    )
    return version_totals.groupBy(*CELL_KEY).agg(
        F.max("version_ms").alias("version_ms"),
        F.max_by("cell_value", "version_ms").alias("cell_value"),
    )
