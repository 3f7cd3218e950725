"""Review ingestion: validation, monitored game lookups, and JSON serialization of messages between jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.strict_json import (
    encode_object,
    parse_object,
    get_string_field,
)
from tidewatch.functions.text import is_blank, strict_integer
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.layout import compute_once
from tidewatch.operators.segmentation import Lexicon
from tidewatch.operators.timeline import is_valid_at, add_validity_intervals

GAME_RELOAD_INTERVAL = timedelta(minutes=60)

# JSON payload schema of a segmented review.
MESSAGE_SCHEMA = "gameId bigint, gameName string, review string, reviewSeg string"


def validate_reviews(feed: DataFrame) -> DataFrame:
    """Decode each JSON ``payload`` into ``game_id`` and ``review``, or set a rejection ``reason``.

    Reasons, in order of precedence: ``bad_json`` (not a single well-formed object), ``bad_fields`` (``gameId``
    or ``review`` is not a JSON string), ``bad_game_id`` (not a 32-bit integer) and ``blank_review``.
    """
    parsed = feed.withColumn(
        "_json", parse_object(F.col("payload"), ["gameId", "review"])
    )
    extracted = parsed.withColumns(
        {
            "_id": get_string_field(F.col("_json"), "gameId"),
            "review": get_string_field(F.col("_json"), "review"),
        }
    ).withColumn("game_id", strict_integer(F.col("_id"), "int").cast("bigint"))
    validated = extracted.withColumn(
        "reason",
        F.when(F.col("_json").isNull(), "bad_json")
        .when(F.col("_id").isNull() | F.col("review").isNull(), "bad_fields")
        .when(F.col("game_id").isNull(), "bad_game_id")
        .when(is_blank(F.col("review")), "blank_review"),
    )
    is_valid = F.col("reason").isNull()
    return compute_once(
        validated.drop("_json", "_id"),
        game_id=F.when(is_valid, F.col("game_id")),
        review=F.when(is_valid, F.col("review")),
        reason=F.col("reason"),
    )


def valid_reviews(feed: DataFrame) -> DataFrame:
    """Decode a feed and return the reviews that pass validation."""
    return (
        validate_reviews(feed)
        .filter(F.col("reason").isNull())
        .select("msg_id", "arrived_at", "game_id", "review")
    )


def get_monitored_games(entries: DataFrame) -> DataFrame:
    """Deduplicate to one row per game, using the latest entry's name, so that joins never duplicate reviews."""
    return entries.groupBy("game_id").agg(
        F.max_by("game_name", "entry_id").alias("game_name"),
        F.count("*").alias("entries"),
    )


def build_game_lookup(entries: DataFrame) -> DataFrame:
    """Build a static lookup table of monitored games for :func:`screen_reviews`."""
    return prepare_lookup_table(get_monitored_games(entries))


def screen_reviews(feed: DataFrame, games: DataFrame) -> DataFrame:
    """Validate raw reviews and add ``game_name``. Reviews with no match in ``games`` are marked ``unmonitored``."""
    enriched = validate_reviews(feed).join(games, "game_id", "left")
    reason = F.coalesce("reason", F.when(F.col("entries").isNull(), "unmonitored"))
    return enriched.withColumn("reason", reason).drop("entries")


def segment_reviews(screened: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each review's tab-delimited tokens as ``review_seg``, or null if it has a rejection ``reason``."""
    is_accepted = F.col("reason").isNull()
    tokenized = lexicon.cut_longest(
        screened.withColumn("_text", F.when(is_accepted, F.col("review"))), "_text"
    )
    return tokenized.withColumn(
        "review_seg", F.when(is_accepted, F.array_join("tokens", "\t"))
    ).drop("_text", "tokens")


def build_game_timeline(
    entries: DataFrame, reload_interval: timedelta = GAME_RELOAD_INTERVAL
) -> DataFrame:
    """Build a lookup table of game entries with validity intervals, given the game list's ``reload_interval``."""
    return prepare_lookup_table(
        add_validity_intervals(
            entries, "game_id", "entry_id", "added_at", reload_interval
        )
    )


def join_games_as_of_arrival(reviews: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join each review to the game entry valid at its arrival time, dropping unmatched reviews."""
    matched = reviews.join(timeline, "game_id").filter(is_valid_at(F.col("arrived_at")))
    return matched.select(*reviews.columns, "entry_id", "game_name")


def encode_raw_messages(reviews: DataFrame) -> DataFrame:
    """Encode ``game_id`` and ``review`` as a ``msg_key`` and the JSON ``payload`` :func:`validate_reviews` expects."""
    key = F.col("game_id").cast("string")
    return reviews.withColumns(
        {"msg_key": key, "payload": encode_object(gameId=key, review=F.col("review"))}
    )


def encode_messages(reviews: DataFrame) -> DataFrame:
    """Serialize segmented reviews as feed records with a JSON ``payload``, keyed by game ID."""
    payload = encode_object(
        gameId=F.col("game_id"),
        gameName=F.col("game_name"),
        review=F.col("review"),
        reviewSeg=F.col("review_seg"),
    )
    return reviews.select(
        "msg_id",
        "arrived_at",
        F.col("game_id").cast("string").alias("msg_key"),
        payload.alias("payload"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the columns serialized by :func:`encode_messages`. They are null for malformed messages."""
    return messages.withColumn("_json", F.from_json("payload", MESSAGE_SCHEMA)).select(
        *messages.columns,
        F.col("_json.gameId").alias("game_id"),
        F.col("_json.gameName").alias("game_name"),
        F.col("_json.review").alias("review"),
        F.col("_json.reviewSeg").alias("review_seg"),
    )
