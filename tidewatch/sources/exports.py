"""Batch table writers. None of them overwrite existing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewatch.functions.times import utc_date
from tidewatch.operators.layout import cluster_by
from tidewatch.sources.filesystem import Folder
from tidewatch.sources.tables import from_rows


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a text column as one file per partition."""
    df.select(column).write.text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, one file per partition in order, and return the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reason``, adding their UTC arrival date as ``reject_date``."""
    return df.filter(F.col("reason").isNotNull()).withColumn(
        "reject_date", utc_date(F.col("arrived_at"))
    )


def quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    """Append messages to a table partitioned by ``reject_date``, skipping existing ones, and return the table."""
    reader = rejected_df.sparkSession.read.schema(rejected_df.schema)
    new_df = rejected_df
    if Folder(rejected_df.sparkSession, path).names():
        new_df = rejected_df.join(
            reader.parquet(path), ["reject_date", "msg_id"], "left_anti"
        )
    cluster_by(new_df, "reject_date").write.partitionBy("reject_date").parquet(
        path, mode="append"
    )
    return reader.parquet(path).select(*rejected_df.columns)


def write_audited(
    df: DataFrame, condition: Column, checksum_col: str, path: str, *columns: str
) -> DataFrame:
    """Write ``columns`` for the rows matching ``condition`` and return audit metrics.

    The metrics are row counts and the exact sum of ``checksum_col`` over the written rows. They are observed in
    the write tasks, which Spark counts once each regardless of retries.
    """
    observation = Observation()
    checksum_value = F.when(
        condition, F.col(checksum_col).cast("decimal(38,0)")
    ).otherwise(0)
    observed_df = df.observe(
        observation,
        F.count("*").alias("read"),
        F.count_if(condition).alias("written"),
        F.sum(checksum_value).alias("sum"),
    )
    observed_df.filter(condition).select(*columns).write.parquet(path)
    rows_read, rows_written, checksum = (
        observation.get[name] or 0 for name in ("read", "written", "sum")
    )
    schema = f"rows_read bigint, rows_written bigint, rows_rejected bigint, {checksum_col}_sum decimal(38,0)"
    return from_rows(
        df.sparkSession,
        [(rows_read, rows_written, rows_read - rows_written, checksum)],
        schema,
    )
