"""Join, export and identity resolution queries over the address and phone records in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import render_template
from tidewatch.operators import profiles
from tidewatch.operators.joins import cogroup, cogroup_paginated
from tidewatch.operators.ranking import add_global_row_number
from tidewatch.session import materialize, new_scratch_path, store
from tidewatch.sources.exports import write_lines, write_table
from tidewatch.sources.feeds import stream_table
from tidewatch.sources.tables import read_table
from tidewatch.streaming.profiles import ProfileJoin, ProfileUpsert
from tidewatch.streaming.replay import drain, replay

log = logging.getLogger(__name__)


def _read_lines(spark: SparkSession, data_dir: str, origin: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_lines").filter(
        F.col("origin") == origin
    )


def _load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.parse_file_records(
        _read_lines(spark, data_dir, "address_file"), "address"
    )


def _load_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.parse_file_records(
        _read_lines(spark, data_dir, "phone_file"), "phone"
    )


def _load_joined_profiles(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return profiles.join_profiles(
        _load_addresses(spark, data_dir), _load_phones(spark, data_dir), how
    )


def _count_non_null_postcodes(address_lines: DataFrame) -> DataFrame:
    counts_df = materialize(profiles.count_postcodes(address_lines))
    null_postcode_row = counts_df.filter(F.col("postcode").isNull()).first()
    log.info(
        "%d address lines have no postcode",
        null_postcode_row.addresses if null_postcode_row else 0,
    )
    return counts_df.filter(F.col("postcode").isNotNull())


def write_report(
    address_lines: DataFrame, phone_lines: DataFrame, output: str
) -> DataFrame:
    """Join raw address and phone lines on user name and return the profiles with an ``html`` column.

    Writes three datasets under ``output``: ``html`` (rendered profiles), ``postcodes`` (address counts per
    postcode) and ``rejected`` (malformed lines).
    """
    lines_df = address_lines.withColumn("origin", F.lit("address_file")).union(
        phone_lines.withColumn("origin", F.lit("phone_file"))
    )
    rejected_df = profiles.parse_records(lines_df).filter(F.col("reason").isNotNull())
    write_table(rejected_df.select(*lines_df.columns, "reason"), f"{output}/rejected")
    write_table(_count_non_null_postcodes(address_lines), f"{output}/postcodes")
    addresses_df = profiles.parse_file_records(address_lines, "address")
    phones_df = profiles.parse_file_records(phone_lines, "phone")
    report_df = store(profiles.join_profiles(addresses_df, phones_df)).withColumn(
        "html", render_template(profiles.PROFILE_HTML)
    )
    write_lines(report_df, "html", f"{output}/html")
    return report_df


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one HTML line for each address and phone pair with the same user name."""
    address_lines = _read_lines(spark, data_dir, "address_file")
    phone_lines = _read_lines(spark, data_dir, "phone_file")
    return write_report(
        address_lines, phone_lines, new_scratch_path(spark, "profile-report")
    )


def postcode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per postcode and log the number of lines with no postcode."""
    return _count_non_null_postcodes(_read_lines(spark, data_dir, "address_file"))


def profile_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join addresses to phones, filling missing phones with a placeholder."""
    phone = F.coalesce("phone", F.lit(profiles.MISSING_PHONE_PLACEHOLDER))
    return _load_joined_profiles(spark, data_dir, "left").withColumns(
        {"phone": phone, "matched": F.col("phone").isNotNull()}
    )


def profile_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join addresses to phones, leaving the address null for unmatched phones."""
    return _load_joined_profiles(spark, data_dir, "right")


def profile_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join addresses and phones, with a ``side`` column showing which inputs each row came from."""
    side = F.when(F.col("phone").isNull(), "address_only").when(
        F.col("address").isNull(), "phone_only"
    )
    return _load_joined_profiles(spark, data_dir, "full").withColumn(
        "side", side.otherwise("both")
    )


def profile_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's addresses and phones into two arrays, avoiding the fan-out of a join."""
    grouped_df = cogroup(
        _load_addresses(spark, data_dir),
        _load_phones(spark, data_dir),
        "user_name",
        "address",
        "phone",
    )
    return grouped_df.toDF("user_name", "addresses", "phones")


def profile_contact_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Cogroup addresses and phones in pages, so no row or task holds an entire hot key, such as a placeholder name."""
    addresses_df = _load_addresses(spark, data_dir)
    phones_df = _load_phones(spark, data_dir)
    pages_df = cogroup_paginated(
        addresses_df, phones_df, "user_name", "address", "phone", page_size
    )
    return pages_df.toDF("user_name", "page_no", "addresses", "phones")


def address_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the addresses from the file and the tagged topic, keeping duplicates."""
    file_df = _load_addresses(spark, data_dir).select(
        "user_name", "address", F.lit("address_file").alias("origin")
    )
    topic_df = profiles.parse_tagged(_read_lines(spark, data_dir, "topic"))
    return file_df.unionByName(
        profiles.select_tag(topic_df, profiles.ADDRESS_TAG, "address").select(
            *file_df.columns
        )
    )


def sorted_address_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number addresses in user name order, write them to globally sorted files and return the written rows."""
    numbered_df = add_global_row_number(
        _load_addresses(spark, data_dir), "sort_no", ["user_name", "line_id"]
    )
    written_df = write_table(numbered_df, new_scratch_path(spark, "addresses"))
    return written_df.select("line_id", "sort_no", "user_name", "address")


def profile_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested JSON document of addresses and phones per person, and write them as JSON Lines."""
    documents_df = materialize(
        profiles.profile_documents(
            _load_addresses(spark, data_dir), _load_phones(spark, data_dir)
        )
    )
    write_lines(documents_df, "document", new_scratch_path(spark, "profile-documents"))
    return documents_df


def person_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON lines into typed person rows, writing rejected lines and their reasons to a separate table."""
    decoded_df = materialize(
        profiles.decode_persons(
            _read_lines(spark, data_dir, "person_json").select("line_id", "line")
        )
    )
    write_table(
        decoded_df.filter(F.col("reason").isNotNull()).drop("persons"),
        new_scratch_path(spark, "rejected-persons"),
    )
    return profiles.explode_persons(decoded_df)


def profile_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user names that are linked, directly or transitively, by shared phone numbers."""
    return profiles.resolve_identity_groups(_load_phones(spark, data_dir))


def profile_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join addresses and phones from the tagged topic on user name within each two-second arrival window."""
    return replay(
        _read_lines(spark, data_dir, "topic"), lambda output: ProfileJoin(spark, output)
    ).result()


def profile_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest address and phone from the tagged topic, however far apart they arrived."""
    topic_df = stream_table(spark, data_dir, "profile_lines").filter(
        F.col("origin") == "topic"
    )
    return drain(topic_df, lambda output: ProfileUpsert(spark, output)).result()
