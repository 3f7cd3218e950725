"""Review ingestion queries that clean, enrich and segment the raw JSON reviews in a data directory."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.markup import strip_html, strip_tags
from tidewatch.operators import reviews, rules
from tidewatch.operators.aggregates import get_time_range
from tidewatch.operators.boundaries import BoundaryModel, segment_with_unknown_words
from tidewatch.operators.insights import find_out_of_vocabulary_words
from tidewatch.operators.layout import sample_by_id, spread
from tidewatch.operators.learning import split_by_time
from tidewatch.operators.segmentation import (
    Lexicon,
    parse_dictionary_entries,
    build_lexicon_entries,
)
from tidewatch.session import new_scratch_path
from tidewatch.sources.exports import write_table
from tidewatch.sources.feeds import stream_table
from tidewatch.sources.tables import read_dimension, read_lines, read_table, table_path
from tidewatch.streaming.job import ReloadingDimension
from tidewatch.streaming.replay import (
    SUBSCRIPTION_DELAY,
    drain,
    assign_loads_after_delay,
    replay,
)
from tidewatch.streaming.reviews import (
    RELAY_RATE,
    GameNameEnrichment,
    ReviewDeduplication,
    ReviewIngestion,
    TopicRelay,
)

log = logging.getLogger(__name__)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "review_feed"))


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw review and return its decoded fields or rejection reason."""
    validated_df = reviews.validate_reviews(_read_feed(spark, data_dir))
    return validated_df.select("msg_id", "game_id", "review", "reason")


def review_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the raw reviews, without replacement."""
    return sample_by_id(
        read_table(spark, data_dir, "review_feed"), "msg_id", fraction, seed
    )


def monitored_game_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monitored games, validate their schema and return exactly one row per game."""
    return reviews.get_monitored_games(
        read_dimension(spark, table_path(data_dir, "monitor_games"), "monitor_games")
    )


def review_tag_stripping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with HTML tags stripped, and as plain text with scripts and styles also removed."""
    review = F.col("review")
    return read_table(spark, data_dir, "segmented_reviews").select(
        "msg_id",
        strip_tags(review).alias("without_tags"),
        strip_html(review).alias("plain_text"),
    )


def review_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write segmented reviews as keyed JSON messages and read them back. The round trip must be lossless."""
    encoded_df = reviews.encode_messages(
        spread(read_table(spark, data_dir, "segmented_reviews"))
    )
    decoded_df = reviews.decode_messages(
        write_table(encoded_df, new_scratch_path(spark, "messages"))
    )
    return decoded_df.withColumnRenamed("payload", "message").drop("arrived_at")


def review_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job on the raw feed and return the valid, segmented reviews of monitored games."""
    games_dim = ReloadingDimension(
        lambda: reviews.build_game_lookup(read_table(spark, data_dir, "monitor_games")),
        reviews.GAME_RELOAD_INTERVAL,
    )
    lexicon = Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))
    feed_df = stream_table(spark, data_dir, "review_feed")
    job = drain(
        feed_df, lambda output: ReviewIngestion(spark, output, games_dim, lexicon)
    )
    return job.result().drop("arrived_at", "payload")


def game_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid reviews to the hourly reloaded game dimension as of arrival time, dropping unmatched reviews."""
    games_dim = ReloadingDimension(
        lambda: reviews.build_game_timeline(
            read_table(spark, data_dir, "monitor_games")
        ),
        reviews.GAME_RELOAD_INTERVAL,
    )
    return drain(
        stream_table(spark, data_dir, "review_feed"),
        lambda output: GameNameEnrichment(spark, output, games_dim),
    ).result()


def repeated_review_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid reviews, keeping the first occurrence so refetched reviews are not counted twice."""
    return replay(
        _read_feed(spark, data_dir), lambda output: ReviewDeduplication(spark, output)
    ).result()


def live_topic_relay(
    spark: SparkSession,
    data_dir: str,
    rate: int = RELAY_RATE,
    delay: timedelta = SUBSCRIPTION_DELAY,
) -> DataFrame:
    """Relay the feed from its latest offset and return the published messages, keyed by game.

    The relay subscribes ``delay`` (one week by default) after the feed starts. Directories stand in for the source
    and target topics. Output is limited to ``rate`` records every three seconds.
    """
    feed_df = assign_loads_after_delay(_read_feed(spark, data_dir), delay)
    return replay(feed_df, lambda output: TopicRelay(spark, output, rate=rate)).result()


def search_mode_segmentation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment valid raw reviews into tokens and subwords, and match rule keywords against both.

    Writes two tables under ``output``: ``reviews`` (the result) and ``keywords`` (review counts per game and keyword).
    """
    output = output or new_scratch_path(spark, "search")
    lexicon = Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))
    segmented_df = lexicon.cut_for_search(
        reviews.valid_reviews(_read_feed(spark, data_dir)), "review"
    )
    rule_set = rules.get_current_rules(read_table(spark, data_dir, "alarm_rules"))
    matches_df = rules.search_keywords(
        segmented_df.select("msg_id", "game_id", "tokens"), rule_set
    )
    written_df = write_table(matches_df, f"{output}/reviews")
    write_table(rules.count_reviews_per_keyword(written_df), f"{output}/keywords")
    log.info("The reviews per game and keyword are in %s/keywords", output)
    return written_df


def lexicon_gap_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words from the upstream segmenter that are missing from the lexicon and so get split during ingestion."""
    entries_df = build_lexicon_entries(read_table(spark, data_dir, "word_lists"))
    return find_out_of_vocabulary_words(
        read_table(spark, data_dir, "segmented_reviews"), entries_df
    )


def learned_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the last week's reviews with a word boundary model trained on earlier ones, and log its accuracy."""
    reviews_df = read_table(spark, data_dir, "segmented_reviews")
    _, end_time = get_time_range(reviews_df)
    train_df, test_df = map(
        spread,
        split_by_time(reviews_df.filter(F.col("review_seg").isNotNull()), end_time),
    )
    model = BoundaryModel.train(train_df, "review_seg")
    log.info(
        "Share of held-out gaps cut rightly: %s", model.accuracy(test_df, "review_seg")
    )
    segmented_df = model.cut(
        test_df.withColumn("text", F.replace("review_seg", F.lit("\t"))),
        "msg_id",
        "text",
    )
    return segmented_df.select(
        "msg_id", F.length(F.array_join("tokens", "")).alias("text_length"), "tokens"
    )


def pretrained_segmentation(
    spark: SparkSession,
    data_dir: str,
    dictionary: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Segment valid raw reviews with a general dictionary and a pretrained model for out-of-vocabulary words.

    ``dictionary`` is the path to a text file with one word and its frequency per line; it defaults to the data
    directory's lexicon. ``model`` is the path to a model saved by :meth:`BoundaryModel.train`. The library does not
    ship a model, so if it is omitted, one is first trained on the data directory's segmented reviews.
    """
    if dictionary:
        lexicon = Lexicon(parse_dictionary_entries(read_lines(spark, dictionary)))
    else:
        lexicon = Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))
    if model:
        boundary_model = BoundaryModel.load(spark, model)
    else:
        boundary_model = BoundaryModel.train(
            spread(read_table(spark, data_dir, "segmented_reviews")), "review_seg"
        )
    valid_df = reviews.valid_reviews(_read_feed(spark, data_dir))
    return segment_with_unknown_words(
        valid_df, "msg_id", "review", lexicon, boundary_model
    )
