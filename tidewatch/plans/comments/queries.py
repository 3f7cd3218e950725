"""Queries for comment segmentation and watch word matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import add_duration, utc_date
from tidewatch.operators import comments
from tidewatch.operators.aggregates import get_time_range
from tidewatch.operators.layout import assign_balanced_shards, spread
from tidewatch.operators.segmentation import (
    Lexicon,
    build_lexicon_entries,
    reestimate_lexicon,
)
from tidewatch.session import materialize, new_scratch_path
from tidewatch.sources.feeds import stream_table
from tidewatch.sources.tables import read_table
from tidewatch.streaming.comments import (
    DailyWordFrequency,
    WatchWordTotals,
    daily_count_table,
)
from tidewatch.streaming.job import ReloadingDimension
from tidewatch.streaming.replay import drain

INCREMENTAL_LOAD_PERIOD = timedelta(days=7)


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))


def _load_watch_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.watch_words(read_table(spark, data_dir, "word_lists"))


def _load_deduplicated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate comments, since the topic may redeliver messages."""
    return (
        read_table(spark, data_dir, "comment_feed").select("msg_id", "body").distinct()
    )


def balanced_comment_shards(
    spark: SparkSession, data_dir: str, shards: int = 10
) -> DataFrame:
    """Distribute comments evenly across shards, regardless of user skew, before expensive text processing."""
    return assign_balanced_shards(
        read_table(spark, data_dir, "comment_feed").select(
            "msg_id", "user_name", "body"
        ),
        shards,
    )


def comment_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment using the longest lexicon match at each position."""
    segmented = _lexicon(spark, data_dir).cut_longest(
        _load_deduplicated_comments(spark, data_dir), "body"
    )
    return segmented.select("msg_id", "tokens", F.size("tokens").alias("token_count"))


def most_probable_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment using the most probable segmentation under the lexicon's word frequencies."""
    segmented = _lexicon(spark, data_dir).cut_most_probable(
        _load_deduplicated_comments(spark, data_dir), "body"
    )
    return segmented.select("msg_id", "best_score", "tokens")


def lexicon_reestimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lexicon's word weights to the comments with three iterations of segmenting and recounting."""
    entries = build_lexicon_entries(read_table(spark, data_dir, "word_lists"))
    return reestimate_lexicon(
        read_table(spark, data_dir, "comment_feed"), "body", entries
    )


def comment_watch_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch words that match a whole token in each comment."""
    feed = spread(read_table(spark, data_dir, "comment_feed").select("msg_id", "body"))
    matches = comments.find_watch_words(
        feed, _lexicon(spark, data_dir), _load_watch_words(spark, data_dir)
    )
    return matches.select("msg_id", "word").distinct()


def watch_word_spikes(
    spark: SparkSession, data_dir: str, minimum: int = 3
) -> DataFrame:
    """Find days when a watch word's comment count reaches both ``minimum`` and twice its prior-week mean."""
    feed = read_table(spark, data_dir, "comment_feed").select("arrived_at", "body")
    matches = comments.find_watch_words(
        spread(feed), _lexicon(spark, data_dir), _load_watch_words(spark, data_dir)
    )
    observed_dates = feed.select(utc_date(F.col("arrived_at")).alias("count_date"))
    return comments.detect_spikes(
        comments.daily_counts(matches, F.col("arrived_at")),
        observed_dates,
        minimum=minimum,
    )


def daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's comments into the stored daily counts and return the counts by posting date.

    Late-arriving comments increase counts for past dates, but only the affected months are rewritten. The
    incremental batch is written twice and applied only once. ``added`` is its contribution to each count.
    """
    feed = read_table(spark, data_dir, "comment_feed")
    _, now = get_time_range(feed)
    is_new = F.col("arrived_at") >= add_duration(now, -INCREMENTAL_LOAD_PERIOD)
    lexicon = _lexicon(spark, data_dir)
    words = _load_watch_words(spark, data_dir)

    def compute_daily_counts(df: DataFrame) -> DataFrame:
        timestamped_comments = spread(
            df.select(F.coalesce("posted_at", "arrived_at").alias("posted_at"), "body")
        )
        return comments.daily_counts(
            comments.find_watch_words(timestamped_comments, lexicon, words),
            F.col("posted_at"),
        )

    table = daily_count_table(spark, new_scratch_path(spark, "daily-counts"))
    table.write(compute_daily_counts(feed.filter(~is_new)), batch_id=0)
    incremental_counts = materialize(compute_daily_counts(feed.filter(is_new)))
    table.write(incremental_counts, batch_id=1)
    table.write(incremental_counts, batch_id=1)
    added_counts = incremental_counts.select(
        "word", "count_date", F.col("comments").alias("added")
    )
    return (
        table.read()
        .join(added_counts, ["word", "count_date"], "left")
        .fillna({"added": 0})
    )


def daily_word_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all comments and return the stored comment counts per watch word and arrival date."""
    lexicon = _lexicon(spark, data_dir)
    words = ReloadingDimension(
        lambda: _load_watch_words(spark, data_dir), comments.WATCH_RELOAD_INTERVAL
    )
    feed = stream_table(spark, data_dir, "comment_feed").select("arrived_at", "body")
    return drain(
        feed, lambda output: DailyWordFrequency(spark, output, lexicon, words)
    ).result()


def watch_word_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per watch word, with new words taking effect at the next watch list reload."""
    lexicon = _lexicon(spark, data_dir)
    words = ReloadingDimension(
        lambda: _load_watch_words(spark, data_dir), comments.WATCH_RELOAD_INTERVAL
    )
    feed = stream_table(spark, data_dir, "comment_feed").select("arrived_at", "body")
    return drain(
        feed, lambda output: WatchWordTotals(spark, output, lexicon, words)
    ).result()
