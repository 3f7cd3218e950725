"""Finding and counting watched words in comments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import interval_start, month_label, utc_date
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.segmentation import Lexicon

WATCH_RELOAD_INTERVAL = timedelta(minutes=5)

DAILY_COUNTS_SCHEMA = (
    "word string, count_date date, count_month string, comments bigint"
)


def watch_words(word_lists: DataFrame) -> DataFrame:
    """Return each distinct watched ``word`` with its earliest ``added_at``, null if it has always been watched."""
    watchlist = word_lists.filter(
        (F.col("list_name") == "watch") & (F.col("word") != "")
    )
    first_added = F.when(F.count("added_at") == F.count("*"), F.min("added_at"))
    return prepare_lookup_table(
        watchlist.groupBy("word").agg(first_added.alias("added_at"))
    )


def find_watch_words(
    comments: DataFrame, lexicon: Lexicon, watchlist: DataFrame
) -> DataFrame:
    """Return one row per comment row and watched word that exactly matches a token in its ``body``."""
    tokenized = lexicon.cut_longest(comments, "body")
    tokens = tokenized.withColumn("word", F.explode(F.array_distinct("tokens"))).drop(
        "body", "tokens"
    )
    return tokens.join(watchlist, "word")


def daily_counts(matches: DataFrame, timestamp: Column) -> DataFrame:
    """Count the ``comments`` per word and UTC date of ``timestamp``."""
    counts = matches.groupBy("word", utc_date(timestamp).alias("count_date")).agg(
        F.count("*").alias("comments")
    )
    return counts.select(
        "word",
        "count_date",
        month_label(F.col("count_date")).alias("count_month"),
        "comments",
    )


def add_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum the daily counts by word and date."""
    return counts.groupBy("word", "count_date", "count_month").agg(
        F.sum("comments").alias("comments")
    )


def filter_watched_at_arrival(
    matches: DataFrame, reload_interval: timedelta = WATCH_RELOAD_INTERVAL
) -> DataFrame:
    """Keep the matches whose word was on the watchlist at the last reload before the comment arrived."""
    loaded_at = interval_start(F.col("arrived_at"), reload_interval)
    return matches.filter(F.col("added_at").isNull() | (F.col("added_at") <= loaded_at))


def detect_spikes(
    counts: DataFrame,
    feed_dates: DataFrame,
    days: int = 7,
    factor: int = 2,
    minimum: int = 3,
) -> DataFrame:
    """Return the daily counts that are at least ``minimum`` and at least ``factor`` times their baseline.

    ``feed_dates`` lists each ``count_date`` on which the feed ran. The baseline, ``usual``, is the word's mean over
    the feed dates in the previous ``days`` days. If there are none, the date has no baseline and cannot be a spike.
    """
    next_dates = F.explode(
        F.sequence(F.date_add("count_date", 1), F.date_add("count_date", days))
    )
    baseline_days = (
        feed_dates.distinct()
        .select(next_dates.alias("count_date"))
        .groupBy("count_date")
        .count()
    )
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("count_date"))
        .rangeBetween(-days, -1)
    )
    totals = counts.withColumn(
        "earlier", F.coalesce(F.sum("comments").over(lookback_window), F.lit(0))
    )
    is_spike = (F.col("comments") >= minimum) & (
        F.col("comments") * F.col("count") >= F.col("earlier") * factor
    )
    baseline = (F.col("earlier") / F.col("count")).alias("usual")
    return (
        totals.join(baseline_days, "count_date")
        .filter(is_spike)
        .select("word", "count_date", "comments", baseline)
    )
