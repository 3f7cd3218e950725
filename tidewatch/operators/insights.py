"""Reports for tuning review monitoring: the review processing funnel and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import HAN
from tidewatch.functions.times import utc_date
from tidewatch.operators.joins import tiled_cross_join
from tidewatch.operators.layout import compute_once
from tidewatch.operators.ranking import top_per_key
from tidewatch.operators.rules import (
    build_ngrams,
    explode_rule_terms,
    collect_words_by_game,
)
from tidewatch.operators.spam import SpamPolicy


def _explode_distinct_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "game_id",
        F.explode(F.array_distinct(F.split("review_seg", "\t"))).alias("word"),
    )


def compute_daily_funnel(
    segmented: DataFrame, policy: SpamPolicy, rules: DataFrame
) -> DataFrame:
    """Count screened, segmented reviews per day by outcome: invalid, unmonitored, spam, kept and matched."""
    classified = policy.judge(segmented.withColumnRenamed("reason", "intake_reason"))
    outcome = (
        F.when(F.col("intake_reason") == "unmonitored", "unmonitored")
        .when(F.col("intake_reason").isNotNull(), "invalid")
        .when(F.col("reason").isNotNull(), "spam")
        .otherwise("kept")
    )
    tokenized = classified.join(
        collect_words_by_game(rules), "game_id", "left"
    ).withColumn("tokens", F.split("review_seg", "\t"))
    is_matched = (outcome == "kept") & F.arrays_overlap(
        "rule_words", build_ngrams("tokens")
    )
    return tokenized.groupBy(utc_date(F.col("arrived_at")).alias("review_date")).agg(
        F.count("*").alias("received"),
        *[
            F.count_if(outcome == name).alias(name)
            for name in ("invalid", "unmonitored", "spam", "kept")
        ],
        F.count_if(is_matched).alias("matched"),
    )


def get_top_words(reviews: DataFrame, rules: DataFrame, count: int = 10) -> DataFrame:
    """Return each game's top Han words by review count, flagging those already used in a rule."""
    by_game_word = (
        _explode_distinct_tokens(reviews)
        .filter(F.col("word").rlike(HAN))
        .groupBy("game_id", "word")
    )
    top_words = top_per_key(
        by_game_word.agg(F.count("*").alias("reviews")),
        ["game_id"],
        [F.desc("reviews"), "word"],
        count,
        "word_rank",
    )
    rule_words = (
        explode_rule_terms(rules)
        .select("game_id", "word")
        .distinct()
        .withColumn("in_rule", F.lit(True))
    )
    flagged = top_words.join(rule_words, ["game_id", "word"], "left").fillna(
        {"in_rule": False}
    )
    return flagged.select("game_id", "word_rank", "word", "reviews", "in_rule")


def count_watch_words_by_game(
    reviews: DataFrame, games: DataFrame, watch_words: DataFrame
) -> DataFrame:
    """For every game and watch word, count the game's reviews that contain the word as a token."""
    mentions = _explode_distinct_tokens(reviews).join(watch_words, "word", "left_semi")
    review_counts = mentions.groupBy("game_id", "word").agg(
        F.count("*").alias("reviews")
    )
    game_word_pairs = tiled_cross_join(
        games.select("game_id"), watch_words.select("word")
    )
    return game_word_pairs.join(review_counts, ["game_id", "word"], "left").fillna(
        {"reviews": 0}
    )


def count_missed_mentions(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Per game and rule word, count the reviews containing it as a substring and those token matching misses.

    A mention is ``missed`` if it begins or ends inside a token, or spans too many tokens.
    """
    texts = compute_once(
        reviews.select("game_id", "review_seg"),
        text=F.replace("review_seg", F.lit("\t")),
    )
    mentioned_words = F.filter("rule_words", lambda word: F.contains("text", word))
    with_mentions = compute_once(
        texts.join(collect_words_by_game(rules), "game_id"), held=mentioned_words
    ).filter(F.size("held") > 0)
    with_missed_words = with_mentions.withColumn(
        "tokens", F.split("review_seg", "\t")
    ).select(
        "game_id",
        "held",
        F.array_except("held", build_ngrams("tokens")).alias("hidden"),
    )
    by_game_word = with_missed_words.withColumn("word", F.explode("held")).groupBy(
        "game_id", "word"
    )
    missed_count = F.count_if(F.array_contains("hidden", F.col("word")))
    return by_game_word.agg(
        F.count("*").alias("mentions"), missed_count.alias("missed")
    )


def find_out_of_vocabulary_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find multi-character Han words in segmented reviews that are not in the lexicon, with review and game counts."""
    counts_by_game = (
        _explode_distinct_tokens(reviews)
        .groupBy("word", "game_id")
        .agg(F.count("*").alias("reviews"))
    )
    word_counts = counts_by_game.groupBy("word").agg(
        F.sum("reviews").alias("reviews"), F.count("*").alias("games")
    )
    return word_counts.filter(F.col("word").rlike(rf"^{HAN}{{2,}}\z")).join(
        lexicon, "word", "left_anti"
    )
