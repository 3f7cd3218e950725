"""Word counts over space-separated lines: global, per interval, and approximate with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import split_fields
from tidewatch.functions.times import interval_start, to_micros
from tidewatch.operators.ranking import add_global_row_number, running_sum
from tidewatch.session import materialize

# Line format for word counts saved as text.
COUNT_LINE_TEMPLATE = "({word},{occurrences})"

INTERVAL_COUNTS_SCHEMA = "batch_start timestamp, word string, occurrences bigint"
# A summary stores lower-bound counts for the most frequent words. The row with a null word holds the total count.
SUMMARY_SCHEMA = "word string, uses bigint"


def explode_words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Explode each ``line`` into one row per ``word``.

    Leading and consecutive spaces produce empty words unless ``drop_empty`` is set.
    """
    words = lines.withColumn("word", F.explode(split_fields(F.col("line"), " "))).drop(
        "line"
    )
    return words.filter(F.col("word") != "") if drop_empty else words


def count_words(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word without normalizing case or punctuation."""
    return explode_words(lines).groupBy("word").agg(F.count("*").alias("occurrences"))


def count_words_per_interval(lines: DataFrame, interval: timedelta) -> DataFrame:
    """Count words per tumbling window of ``arrived_at``, identified by ``batch_start``."""
    bucketed_lines = lines.select(
        interval_start(F.col("arrived_at"), interval).alias("batch_start"), "line"
    )
    return (
        explode_words(bucketed_lines)
        .groupBy("batch_start", "word")
        .agg(F.count("*").alias("occurrences"))
    )


def sliding_window(size: timedelta, slide: timedelta) -> Column:
    """Build a sliding window over ``arrived_at``. A row is repeated for each window that contains it."""
    return F.window(
        "arrived_at",
        f"{to_micros(size)} microseconds",
        f"{to_micros(slide)} microseconds",
    )


def count_per_window(
    df: DataFrame, key: str, size: timedelta, slide: timedelta
) -> DataFrame:
    """Count ``occurrences`` per key and ``arrived_at`` window in a batch DataFrame or watermarked stream."""
    counts = df.groupBy(sliding_window(size, slide), key).agg(
        F.count("*").alias("occurrences")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "occurrences",
        key,
    )


def rank_words(counts: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``word_rank`` by descending ``occurrences``, then word, globally or per ``partition_by`` group."""
    order_by = [F.desc("occurrences"), "word"]
    if partition_by:
        return running_sum(counts, "word_rank", F.lit(1), partition_by, order_by)
    return add_global_row_number(counts, "word_rank", order_by)


def update_summary(
    summary: DataFrame, lines: DataFrame, max_counters: int
) -> DataFrame:
    """Merge the words in ``lines`` into a Misra-Gries summary of at most ``max_counters`` words.

    Exact counts are added to the summary, then the largest count beyond its capacity is subtracted from every
    word's count. After any number of merges, a word is undercounted by at most ``1 / (max_counters + 1)`` of the
    total count (Agarwal et al., "Mergeable summaries", 2012).
    """
    batch_counts = (
        explode_words(lines.select("line"), drop_empty=True)
        .rollup("word")
        .agg(F.count("*").alias("uses"))
    )
    merged = (
        batch_counts.unionByName(summary)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # Take the total row, which sorts first, the top max_counters words, and the first word to be evicted.
    top_counts = materialize(
        merged.orderBy(F.desc("uses"), "word").limit(max_counters + 2)
    )
    decrement = top_counts.agg(
        F.when(F.count("word") > max_counters, F.min("uses")).otherwise(0)
    ).first()[0]
    adjusted_count = F.when(F.col("word").isNull(), F.col("uses")).otherwise(
        F.col("uses") - decrement
    )
    return top_counts.withColumn("uses", adjusted_count).filter(F.col("uses") > 0)


def frequent_words(
    summary: DataFrame, min_support: float, max_counters: int
) -> DataFrame:
    """Return the words whose relative frequency may be at least ``min_support``, with their ``use_estimate``."""
    total_count = summary.agg(F.max("uses")).first()[0] or 0
    is_candidate = F.col("uses") >= total_count * (min_support - 1 / max_counters)
    return summary.filter(F.col("word").isNotNull() & is_candidate).select(
        "word", F.col("uses").alias("use_estimate")
    )
