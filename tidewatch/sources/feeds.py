"""Streaming readers that map a directory, Kafka topic or socket to a declared table schema."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidewatch.operators.reviews import decode_messages
from tidewatch.sources import kafka
from tidewatch.sources.filesystem import Folder
from tidewatch.sources.tables import SCHEMAS, table_path

SOCKET_SCHEME = "socket://"
FOLDER_FORMATS = ("parquet", "json", "text", "messages")
# By default Spark ignores files over a week older than the newest one, which would skip backfills from an archive.
_UNLIMITED_FILE_AGE = "3650000d"
# Jobs may cache a micro-batch, so the batch size for a stored table scales with the cluster's core count.
BATCH_BYTES_PER_CORE = 128 * 2**20


def _build_folder_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    form: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from new files under ``path``, processing each file once, oldest first."""
    return _build_folder_reader(spark, max_files).format(form).schema(schema).load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` from its files in ``data_dir``. Files are unordered and never split across batches."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so use a brace glob that matches just this file.
        parent_dir, file_name = posixpath.split(path)
        path = f"{parent_dir}/{{{file_name}}}"
    max_batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    reader = spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from new text files under ``path``, using the file modification time as ``arrived_at``."""
    return (
        _build_folder_reader(spark, max_files)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets are not replayable, so data sent during a restart is lost."""
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp="true")
        .load()
    )
    return lines_df.select(
        F.col("timestamp").alias("arrived_at"), F.col("value").alias("line")
    )


def map_message_columns(messages_df: DataFrame, table: str) -> DataFrame:
    """Map keyed text messages to the columns of ``table``. A directory source is treated as a single partition."""
    if table == "segmented_reviews":
        messages_df = decode_messages(messages_df)
    if "msg_offset" not in messages_df.columns:
        messages_df = messages_df.withColumns(
            {"partition_no": F.lit(0), "msg_offset": F.col("msg_id")}
        )
    derived_columns = {
        "line_id": F.col("msg_id"),
        "line": F.col("payload"),
        "body": F.col("payload"),
        "user_name": F.col("msg_key"),
        "posted_at": F.lit(None).cast("timestamp"),
        "origin": F.lit("topic"),
        "file_name": F.coalesce("msg_key", F.col("partition_no").cast("string")),
        "line_no": F.pmod("msg_offset", 2**31).cast("int"),
    }
    mapped_df = messages_df.withColumns(derived_columns)
    target_columns = StructType.fromDDL(SCHEMAS[table]).names
    if not set(target_columns) <= set(mapped_df.columns):
        raise ValueError(
            f"{table} cannot be read from messages; give a folder of Parquet or JSON rows"
        )
    return mapped_df.select(*target_columns)


def is_folder(location: str) -> bool:
    return not location.startswith((kafka.SCHEME, SOCKET_SCHEME))


def is_plain_text_source(location: str, form: str) -> bool:
    """Return whether the source provides only timestamped lines, without IDs, keys or offsets."""
    return location.startswith(SOCKET_SCHEME) or (
        is_folder(location) and form == "text"
    )


def read_feed_stream(
    spark: SparkSession,
    location: str,
    table: str,
    form: str = "parquet",
    max_per_batch: int | None = None,
    start: str | Mapping[int, int] | None = None,
) -> DataFrame:
    """Stream ``table`` from ``kafka://<servers>/<topic>``, ``socket://<host>:<port>`` or a directory.

    ``form`` is the format of a directory source: ``parquet`` or ``json`` rows, ``text`` lines, or ``messages``
    published by another job. ``max_per_batch`` limits the number of Kafka records or files per micro-batch.
    ``start`` sets the starting offsets (Kafka only, latest by default); to skip a directory's existing files, call
    the job's ``subscribe``. Raises ``ValueError`` if the source cannot provide the table's columns.
    """
    if location.startswith(kafka.SCHEME):
        return map_message_columns(
            kafka.read_topic_stream(spark, location, start or "latest", max_per_batch),
            table,
        )
    if start is not None:
        raise ValueError("only a topic can be opened at a start position")
    if is_plain_text_source(location, form):
        if table != "text_lines" and not (table == "log_lines" and is_folder(location)):
            raise ValueError(
                f"{table} cannot be read from bare lines; give rows, messages or a topic"
            )
        if is_folder(location):
            return read_text_stream(spark, location, max_per_batch)
        address = urlsplit(location)
        return read_socket_stream(spark, address.hostname, address.port)
    if form == "messages":
        return map_message_columns(
            stream_folder(
                spark, location, SCHEMAS["review_feed"], max_files=max_per_batch
            ),
            table,
        )
    return stream_folder(spark, location, SCHEMAS[table], form, max_per_batch)


def union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Union streams by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
