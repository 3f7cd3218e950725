"""Input table schemas, and readers for Parquet tables, text files and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.sources.jdbc import is_jdbc, read_jdbc

SCHEMAS = {
    "review_feed": "msg_id bigint, arrived_at timestamp, msg_key string, payload string",
    "segmented_reviews": (
        "msg_id bigint, arrived_at timestamp, game_id bigint, game_name string, review string, review_seg string"
    ),
    "monitor_games": "entry_id bigint, game_id bigint, game_name string, added_at timestamp",
    "alarm_rules": (
        "edit_id bigint, edited_at timestamp, rule_id bigint, rule_name string, game_id bigint, "
        "game_name string, threshold int, words string, rule_type int, rule_state int"
    ),
    "spam_patterns": "entry_id bigint, kind string, macro_name string, body string, topic string",
    "word_lists": "word string, list_name string, freq bigint, added_at timestamp",
    "comment_feed": "msg_id bigint, arrived_at timestamp, posted_at timestamp, user_name string, body string",
    "behavior_feed": "msg_id bigint, arrived_at timestamp, msg_key string, payload string",
    "log_lines": "file_name string, line_no int, arrived_at timestamp, line string",
    "text_lines": "line_id bigint, arrived_at timestamp, partition_no int, msg_offset bigint, line string",
    "profile_lines": "line_id bigint, arrived_at timestamp, origin string, line string",
    "cell_requests": (
        "request_id bigint, op string, row_key string, family string, qualifier string, "
        "version_ms bigint, cell_value string"
    ),
    "pages": "page_id bigint, url string, html string",
    "review_pages": "page_id bigint, fetched_at timestamp, game_id bigint, page_no int, html string",
    "stored_alarms": (
        "alarm_id bigint, raised_at timestamp, rule_id bigint, rule_name string, game_id bigint, "
        "game_name string, words string, words_freq string, has_sent int, is_problem int"
    ),
    "alarm_verdicts": "verdict_id bigint, arrived_at timestamp, alarm_id bigint, is_problem int",
}

_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dimension(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the dimension table ``name`` from a Parquet directory, ``jdbc:<url>#<table>`` or ``jdbc:<url>#<query>``.

    Raises ``ValueError`` if a declared column is missing or has the wrong type. Column names are matched
    case-insensitively, and narrower integer types are upcast.
    """
    source_df = (
        read_jdbc(spark, location)
        if is_jdbc(location)
        else spark.read.parquet(location)
    )
    source_columns = {
        column.lower(): (column, data_type) for column, data_type in source_df.dtypes
    }
    columns = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        column, actual_type = source_columns.get(field.name, (None, "missing"))
        if actual_type != expected_type and actual_type not in _NARROWER_TYPES.get(
            expected_type, ()
        ):
            raise ValueError(
                f"{name}.{field.name} must be {expected_type} but is {actual_type}"
            )
        columns.append(F.col(column).cast(expected_type).alias(field.name))
    return source_df.select(*columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per ``line``, with a unique ``line_id`` to distinguish duplicates."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def from_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that downstream plans need no Python workers for them."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
