"""Parse, join, export and link address and phone records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.strict_json import (
    encode_object,
    get_int_field,
    let,
    get_object_field,
    parse_objects,
    get_string_field,
)
from tidewatch.operators.aggregates import collect_sorted_values
from tidewatch.operators.components import connected_components
from tidewatch.operators.delimited import parse_delimited
from tidewatch.operators.joins import salted_join
from tidewatch.operators.layout import compute_once
from tidewatch.session import materialize

# Record type tags for the mixed topic, profile display templates, and the placeholder for a missing phone.
ADDRESS_TAG = 0
PHONE_TAG = 1
PROFILE_HTML = "<h2>姓名：{user_name}</h2><p>地址：{address}</p><p>电话：{phone}</p>"
PROFILE_LINE = "姓名：{user_name}, 地址：{address}, 电话：{phone}"
MISSING_PHONE_PLACEHOLDER = "空值"


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each space-delimited ``line`` into ``user_name`` and ``value``, or set ``reason`` to ``short``."""
    return parse_delimited(lines, "line", " ", ["user_name", "value"])


def parse_file_records(lines: DataFrame, value_col: str) -> DataFrame:
    """Return ``line_id``, ``user_name`` and ``value_col`` for the valid lines of an address or phone file."""
    parsed = parse_records(lines).filter(F.col("reason").isNull())
    return parsed.select("line_id", "user_name", F.col("value").alias(value_col))


def parse_tagged(lines: DataFrame) -> DataFrame:
    """Parse each tab-delimited topic ``line`` into ``user_name``, ``value`` and ``tag``, or set a rejection ``reason``."""
    parsed = parse_delimited(
        lines, "line", "\t", ["user_name", "value", "tag"], {"tag": "bad_tag"}
    )
    unknown_tag_reason = F.when(~F.col("tag").isin(ADDRESS_TAG, PHONE_TAG), "bad_tag")
    return parsed.withColumn("reason", F.coalesce("reason", unknown_tag_reason))


def select_tag(parsed: DataFrame, tag: int, value_col: str) -> DataFrame:
    """Filter mixed-topic records by ``tag`` and rename ``value`` to ``value_col``."""
    return (
        parsed.filter(F.col("tag") == tag)
        .withColumnRenamed("value", value_col)
        .drop("tag")
    )


def join_profiles(
    addresses: DataFrame, phones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join address and phone records on ``user_name``. Duplicate names produce every address-phone pair."""
    phones = phones.withColumnRenamed("line_id", "phone_line_id")
    return salted_join(addresses, phones, ["user_name"], how).select(
        "user_name", "address", "phone"
    )


def postcode(address: Column) -> Column:
    """Extract the postcode from ``city#postcode``, or return null if it is missing or empty."""
    return F.nullif(F.split_part(address, F.lit("#"), F.lit(2)), F.lit(""))


def count_postcodes(address_lines: DataFrame) -> DataFrame:
    """Count ``addresses`` per ``postcode``. Lines without a postcode are counted under null."""
    address = F.split_part("line", F.lit(" "), F.lit(2))
    return address_lines.groupBy(postcode(address).alias("postcode")).agg(
        F.count("*").alias("addresses")
    )


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return the latest ``address`` and ``phone`` per user. Both are structs whose first field is their time."""
    return contacts.groupBy("user_name").agg(
        F.max("address").alias("address"), F.max("phone").alias("phone")
    )


def profile_documents(addresses: DataFrame, phones: DataFrame) -> DataFrame:
    """Build one JSON ``document`` per user, containing their addresses and the record count for each phone."""
    phone_counts = (
        phones.groupBy("user_name", "phone")
        .agg(F.count("*").alias("records"))
        .groupBy("user_name")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("phone", "records")))
            ).alias("phones"),
            F.sum("records").alias("phone_count"),
        )
    )
    profiles = collect_sorted_values(addresses, ["user_name"], "address").join(
        phone_counts, "user_name", "full"
    )
    address_array = F.coalesce("address", F.array())
    document = encode_object(
        username=F.col("user_name"),
        addresses=F.transform(
            address_array,
            lambda addr: F.struct(
                F.substring_index(addr, "#", 1).alias("city"),
                postcode(addr).alias("postcode"),
            ),
        ),
        phones=F.coalesce("phones", F.create_map()),
    )
    return profiles.select(
        "user_name",
        document.alias("document"),
        F.size(address_array).cast("bigint").alias("address_count"),
        F.coalesce("phone_count", F.lit(0)).alias("phone_count"),
    )


def decode_persons(lines: DataFrame) -> DataFrame:
    """Decode each JSON ``line`` (one person or an array of them) into ``persons``, or set a rejection ``reason``.

    The person schema is ``{"username": string, "attribute": {"age": integer, "weight": integer}}``. If any
    person is invalid, the whole line is rejected.
    """

    def parse_person(parsed: Column) -> Column:
        return let(
            get_object_field(parsed, "attribute", ["age", "weight"]),
            lambda attribute: F.struct(
                get_string_field(parsed, "username").alias("user_name"),
                get_int_field(attribute, "age").alias("age"),
                get_int_field(attribute, "weight").alias("weight"),
            ),
        )

    persons = F.transform(
        parse_objects(F.col("line"), ["username", "attribute"]), parse_person
    )
    has_invalid_person = F.exists(
        "persons", lambda p: p.user_name.isNull() | p.age.isNull() | p.weight.isNull()
    )
    reason = F.when(F.col("persons").isNull(), "bad_json").when(
        has_invalid_person, "bad_person"
    )
    return compute_once(
        lines.withColumn("persons", persons), persons=F.col("persons"), reason=reason
    )


def explode_persons(decoded: DataFrame) -> DataFrame:
    """Explode each valid line into one row per person, with a 1-based ``person_no``."""
    exploded = decoded.filter(F.col("reason").isNull()).select(
        "line_id", F.posexplode("persons").alias("place", "one")
    )
    return exploded.select("line_id", (F.col("place") + 1).alias("person_no"), "one.*")


def resolve_identity_groups(phones: DataFrame) -> DataFrame:
    """Group users who share a phone, directly or transitively, and label each group with its minimum user name.

    Each user is linked to the minimum user name for their phone, so a phone with n users yields n edges, not n squared.
    """
    user_phones = materialize(phones.select("user_name", "phone").distinct())
    shared_phones = (
        user_phones.filter(F.col("phone") != "")
        .groupBy("phone")
        .agg(F.min("user_name").alias("b"), F.count("*").alias("names"))
        .filter(F.col("names") > 1)
    )
    edges = salted_join(user_phones, shared_phones, ["phone"]).select(
        F.col("user_name").alias("a"), "b"
    )
    members = connected_components(edges).toDF("user_name", "group_name")
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    users = user_phones.select("user_name").distinct()
    return users.join(
        salted_join(members, group_sizes, ["group_name"]), "user_name", "left"
    ).select(
        "user_name",
        F.coalesce("group_name", "user_name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
