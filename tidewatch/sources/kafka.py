"""Kafka source and sink, addressed as ``kafka://<servers>/<topic>``. Requires Spark's Kafka connector at runtime."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.filesystem import Folder

CONNECTOR = "kafka"
SCHEME = "kafka://"
# The connector's sentinel values for a partition's earliest and latest offsets.
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1

_ID_HEADER = "msg_id"
_OFFSET_BITS = 48


def _parse_location(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix(SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"a topic location has the form {SCHEME}<servers>/<topic>")
    return servers, topic


def build_source_options(
    location: str,
    start: str | Mapping[int, int] = "latest",
    max_per_batch: int | None = None,
) -> dict[str, str]:
    """Build the connector options for reading a topic.

    ``start`` is ``latest``, ``earliest``, or a starting offset for each partition to read, which may be
    ``EARLIEST_OFFSET`` or ``LATEST_OFFSET``. It applies only to the first run; later runs resume from the checkpoint.
    """
    servers, topic = _parse_location(location)
    options = {"kafka.bootstrap.servers": servers, "includeHeaders": "true"}
    if isinstance(start, str):
        options |= {"subscribe": topic, "startingOffsets": start}
    else:
        options |= {
            "assign": json.dumps({topic: sorted(start)}),
            "startingOffsets": json.dumps({topic: dict(start)}),
        }
    if max_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(max_per_batch)
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the feed schema, deriving any missing message ID from the partition and offset."""
    header_id = F.get(F.filter("headers", lambda header: header.key == _ID_HEADER), 0)[
        "value"
    ]
    fallback_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        F.coalesce(header_id.cast("string").try_cast("bigint"), fallback_id).alias(
            "msg_id"
        ),
        # Cap the producer's timestamp so that clock skew cannot advance a job's clock into the future.
        F.least("timestamp", F.current_timestamp()).alias("arrived_at"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert a feed to Kafka records, with ``msg_id`` in a header so that consumers can deduplicate."""
    header = F.struct(
        F.lit(_ID_HEADER).alias("key"),
        F.col("msg_id").cast("string").cast("binary").alias("value"),
    )
    return df.select(
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(header).alias("headers"),
    )


def read_topic_stream(
    spark: SparkSession,
    location: str,
    start: str | Mapping[int, int] = "latest",
    max_per_batch: int | None = None,
) -> DataFrame:
    """Read a topic as a streaming feed. See :func:`build_source_options` for starting offsets."""
    options = build_source_options(location, start, max_per_batch)
    return from_kafka_records(
        spark.readStream.format(CONNECTOR).options(**options).load()
    )


class KafkaSink:
    """A sink that publishes a feed to Kafka and records completed batches in the ``progress`` directory.

    Completed batches are never resent. The connector is not transactional, so a batch that fails midway is resent.
    """

    def __init__(self, spark: SparkSession, location: str, progress: str):
        servers, topic = _parse_location(location)
        self._options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            "kafka.enable.idempotence": "true",
        }
        self._progress = Folder(spark, progress)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self._progress.exists(f"batch_id={batch_id}"):
            to_kafka_records(df).write.format(CONNECTOR).options(**self._options).save(
                mode="append"
            )
            self._progress.create(f"batch_id={batch_id}")
