"""Queries that extract text from stored web pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.markup import strip_html
from tidewatch.operators.layout import spread
from tidewatch.operators.pages import extract_paragraphs
from tidewatch.operators.reviews import encode_raw_messages
from tidewatch.session import new_scratch_path
from tidewatch.sources.exports import write_table
from tidewatch.sources.tables import read_table

log = logging.getLogger(__name__)

# HTML tag and CSS class of the element that contains the review text on the review site.
REVIEW_CONTAINER = "div"
REVIEW_CLASS = "item-text-body"


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each page by stripping scripts, styles and tags."""
    pages = spread(read_table(spark, data_dir, "pages"))
    page_texts = pages.select("page_id", strip_html(F.col("html")).alias("plain_text"))
    return page_texts.withColumn("text_length", F.length("plain_text"))


def page_paragraphs(
    spark: SparkSession,
    data_dir: str,
    container: str = "article",
    css_class: str | None = None,
) -> DataFrame:
    """Extract the direct child paragraphs of each page's container, as is done for review extraction."""
    return extract_paragraphs(
        spread(read_table(spark, data_dir, "pages").drop("url")), container, css_class
    )


def harvest_reviews(
    pages: DataFrame,
    output_dir: str,
    container: str = REVIEW_CONTAINER,
    css_class: str = REVIEW_CLASS,
) -> DataFrame:
    """Publish each review paragraph in ``pages`` as a raw review message and return the messages.

    Three tables are written to the new directory ``output_dir``: ``messages`` (the input to review ingestion),
    ``rejected`` (pages missing a game ID or HTML) and ``games`` (message counts per game).
    """
    rejection_reason = F.when(F.col("game_id").isNull(), "no_game").when(
        F.col("html").isNull(), "no_html"
    )
    write_table(
        pages.withColumn("reason", rejection_reason).filter(
            rejection_reason.isNotNull()
        ),
        f"{output_dir}/rejected",
    )

    valid_pages = spread(
        pages.filter(rejection_reason.isNull()).select(
            "page_id", "game_id", "fetched_at", "html"
        )
    )
    paragraphs = extract_paragraphs(valid_pages, container, css_class, only_class=True)
    reviews = paragraphs.withColumnsRenamed(
        {"paragraph": "review", "fetched_at": "arrived_at"}
    )
    reviews_with_ids = reviews.withColumn(
        "msg_id", F.xxhash64("page_id", "paragraph_no")
    )
    published = write_table(
        encode_raw_messages(reviews_with_ids), f"{output_dir}/messages"
    )

    counts_by_game = write_table(
        published.groupBy("game_id").agg(F.count("*").alias("messages")),
        f"{output_dir}/games",
    )
    message_count, game_count = counts_by_game.agg(
        F.sum("messages"), F.count("*")
    ).first()
    log.info(
        "Published %d messages of %d games, which %s/games lists",
        message_count or 0,
        game_count,
        output_dir,
    )
    return published


def review_harvest(
    spark: SparkSession,
    data_dir: str,
    container: str = REVIEW_CONTAINER,
    css_class: str = REVIEW_CLASS,
) -> DataFrame:
    """Extract reviews from the stored review pages as raw JSON messages keyed by game."""
    pages = read_table(spark, data_dir, "review_pages")
    published = harvest_reviews(
        pages, new_scratch_path(spark, "harvest"), container, css_class
    )
    return published.select(
        "page_id", "paragraph_no", "game_id", "msg_key", "review", "payload"
    )
