"""Queries that build a wide-column table from cell requests and read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import render_template
from tidewatch.operators import cells
from tidewatch.operators.aggregates import log_product
from tidewatch.session import new_scratch_path
from tidewatch.sources.folders import KeyedTable
from tidewatch.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_requests")


def _get_live_cells(requests: DataFrame) -> DataFrame:
    return cells.filter_live_cells(
        cells.newest_versions(cells.to_cell_versions(requests))
    )


def open_cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a keyed table that keeps the latest version of each cell."""
    return KeyedTable(spark, path, cells.VERSION_SCHEMA, cells.newest_versions)


def _store_and_upsert(initial_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Store ``initial_versions``, upsert ``updates``, and return the live cells."""
    table = open_cell_table(
        initial_versions.sparkSession,
        new_scratch_path(initial_versions.sparkSession, "cells"),
    )
    table.upsert(cells.newest_versions(initial_versions), batch_id=0)
    table.upsert(cells.newest_versions(updates), batch_id=1, compact=True)
    return cells.filter_live_cells(table.read())


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier puts, upsert the later ones, and return the cell table."""
    puts = cells.to_cell_versions(_read_requests(spark, data_dir), ["put"])
    is_initial_load = F.col("request_id") < int(
        puts.agg(F.avg("request_id")).first()[0] or 0
    )
    return _store_and_upsert(
        puts.filter(is_initial_load), puts.filter(~is_initial_load)
    )


def cell_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes to the stored puts and return the remaining live cells."""
    requests = _read_requests(spark, data_dir)
    return _store_and_upsert(
        cells.to_cell_versions(requests, ["put"]),
        cells.to_cell_versions(requests, ["delete"]),
    )


def cell_family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the ``info`` column family and return each row's current name, city and level."""
    return cells.scan_family(
        _get_live_cells(_read_requests(spark, data_dir)),
        "info",
        ["name", "city", "level"],
    )


def cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all get requests in one batch against the final table state."""
    requests = _read_requests(spark, data_dir)
    return cells.look_up_cells(
        requests.filter(F.col("op") == "get"), _get_live_cells(requests)
    )


def cell_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all counts written to each statistics cell. The cell itself stores only the latest count."""
    return cells.sum_counts_per_cell(
        cells.extract_written_counts(_read_requests(spark, data_dir))
    )


def global_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of all written counts as a sign and a logarithm."""
    return log_product(
        cells.extract_written_counts(_read_requests(spark, data_dir)), F.col("amount")
    )


def table_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the segmented reviews into wide-column store format, with one row per cell."""
    review_cells = cells.to_cells(
        read_table(spark, data_dir, "segmented_reviews"), "msg_id", "review"
    )
    return review_cells.withColumn("listing", render_template(cells.CELL_LINE_TEMPLATE))
