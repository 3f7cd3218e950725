"""Streaming jobs that consume a topic of tagged address and phone records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import render_template
from tidewatch.functions.times import interval_start
from tidewatch.operators.joins import salted_join
from tidewatch.operators.layout import cluster_by
from tidewatch.operators.profiles import (
    ADDRESS_TAG,
    PHONE_TAG,
    PROFILE_LINE,
    latest_contacts,
    parse_tagged,
    select_tag,
)
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import AppendTable, KeyedTable
from tidewatch.sources.intervals import IntervalPartitionedTable
from tidewatch.streaming.job import PREVIEW_ROWS, StreamJob, cached


class ProfileJoin(StreamJob):
    """Join address and phone records on user name within each two-second interval.

    Records are stored in one-minute partitions, so late records can always be matched. A micro-batch reads only
    the partitions it touches and rewrites none. Each pair is emitted once, by the micro-batch that completes it.
    """

    interval = timedelta(seconds=2)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        records_schema = "batch_start timestamp, user_name string, line_id bigint, value string, tag bigint"
        profiles_schema = "batch_start timestamp, user_name string, address string, phone string, profile string"
        self.records = IntervalPartitionedTable(
            spark, self.output, "records", records_schema
        )
        self.profiles = AppendTable(spark, self.output / "profiles", profiles_schema)
        self.rejected = self.reject_table(
            "line_id bigint, arrived_at timestamp, line string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_tagged(batch).withColumn(
            "batch_start", interval_start(F.col("arrived_at"), self.interval)
        )
        with cached(parsed):
            self.rejected.write(rejected(parsed), batch_id)
            minute_start_ms = F.unix_millis(
                interval_start(F.col("batch_start"), timedelta(minutes=1))
            )
            valid_records = parsed.filter(F.col("reason").isNull()).withColumn(
                "start_ms", minute_start_ms
            )
            stored_records = self.records.read_beside(valid_records)
            new_records = valid_records.select(*stored_records.columns)
            combined = new_records.withColumn("new", F.lit(True)).union(
                stored_records.withColumn("new", F.lit(False))
            )
            addresses, phones = select_tag(
                combined, ADDRESS_TAG, "address"
            ), select_tag(combined, PHONE_TAG, "phone")
            phones = phones.withColumnsRenamed(
                {"new": "new_phone", "line_id": "phone_line_id"}
            )
            pairs = salted_join(addresses, phones, ["batch_start", "user_name"])
            new_pairs = pairs.filter(F.col("new") | F.col("new_phone"))
            self.profiles.write(
                new_pairs.withColumn("profile", render_template(PROFILE_LINE)), batch_id
            )
            self.records.stage(cluster_by(new_records, "start_ms"), batch_id)
        self.records.publish(batch_id)
        self.profiles.read(batch_id).select("profile").show(PREVIEW_ROWS, truncate=100)

    def result(self) -> DataFrame:
        return self.profiles.read()


class ProfileUpsert(StreamJob):
    """Upsert each user's latest address and latest phone, even when records arrive out of order."""

    interval = timedelta(seconds=2)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        contact_type = "struct<arrived_at: timestamp, line_id: bigint, value: string>"
        schema = f"user_name string, address {contact_type}, phone {contact_type}"
        self.profiles = KeyedTable(
            spark, self.output / "profiles", schema, latest_contacts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        contact = F.struct("arrived_at", "line_id", "value")
        valid_records = parse_tagged(batch).filter(F.col("reason").isNull())
        contacts = valid_records.select(
            "user_name",
            F.when(F.col("tag") == ADDRESS_TAG, contact).alias("address"),
            F.when(F.col("tag") == PHONE_TAG, contact).alias("phone"),
        )
        self.profiles.upsert(latest_contacts(contacts), batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read().select(
            "user_name",
            F.col("address.value").alias("address"),
            F.col("phone.value").alias("phone"),
            F.greatest("address.arrived_at", "phone.arrived_at").alias("updated_at"),
        )
