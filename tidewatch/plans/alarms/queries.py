"""Queries for keyword rules and alarms, including reports for tuning them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import alarms, insights, reviews, rules
from tidewatch.operators.comments import watch_words
from tidewatch.operators.layout import spread
from tidewatch.operators.segmentation import Lexicon
from tidewatch.operators.verdicts import summarize_verdicts
from tidewatch.plans.spam.queries import load_policy
from tidewatch.sources.tables import read_table
from tidewatch.streaming.alarms import ReviewAlarms, ReviewMonitoring, load_rules
from tidewatch.streaming.delivery import AlarmDelivery
from tidewatch.streaming.job import ReloadingDimension
from tidewatch.streaming.replay import assign_loads_by_arrival, replay

BACKFILL_PERIOD = timedelta(hours=1)
TRIAL_FACTORS = (1, 2, 5, 10, 100)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.get_current_rules(read_table(spark, data_dir, "alarm_rules"))


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.build_game_lookup(read_table(spark, data_dir, "monitor_games"))


def _load_non_spam_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_policy(spark, data_dir).keep(
        spread(read_table(spark, data_dir, "segmented_reviews"))
    )


def _replay_alarms(
    spark: SparkSession,
    data_dir: str,
    follow_edit_times: bool = False,
    redeliver: bool = False,
) -> ReviewAlarms:
    reload_interval = rules.RULE_RELOAD_INTERVAL
    rule_set = ReloadingDimension(
        lambda: load_rules(
            read_table(spark, data_dir, "alarm_rules"), follow_edit_times
        ),
        reload_interval,
    )
    policy = ReloadingDimension(lambda: load_policy(spark, data_dir), reload_interval)
    feed = spread(read_table(spark, data_dir, "segmented_reviews"))
    return replay(
        feed, lambda output: ReviewAlarms(spark, output, rule_set, policy), redeliver
    )


def active_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active rule and term. Enabled but invalid rules are logged."""
    rule_set = load_rules(read_table(spark, data_dir, "alarm_rules"))
    terms = rules.explode_rule_terms(
        rule_set, "rule_type", "threshold", F.size("terms").alias("term_count")
    )
    return terms.select(
        "rule_id", "word", "game_id", "rule_type", "threshold", "term_count"
    )


def review_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-spam review against the rule terms for its game."""
    matches = rules.match_terms(
        _load_non_spam_reviews(spark, data_dir), _rules(spark, data_dir)
    )
    return matches.select("msg_id", "rule_id", "word", "game_id")


def rule_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews matching each term of each active rule, including zero counts."""
    return rules.count_term_hits(
        _load_non_spam_reviews(spark, data_dir), _rules(spark, data_dir)
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active rule over all reviews, without counter resets, and compare it with its threshold."""
    rule_set = _rules(spark, data_dir)
    return rules.score_rules(
        rules.count_term_hits(_load_non_spam_reviews(spark, data_dir), rule_set),
        rule_set,
    )


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that prevent useful alarms: a rule's state, its game, or terms that never match."""
    rule_set = _rules(spark, data_dir)
    counts = rules.count_term_hits(_load_non_spam_reviews(spark, data_dir), rule_set)
    return rules.audit_rules(rule_set, _games(spark, data_dir), counts)


def counter_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry over the counters accumulated under each rule's previous version to its current version."""
    edits = read_table(spark, data_dir, "alarm_rules")
    counters = rules.count_term_hits(
        _load_non_spam_reviews(spark, data_dir), rules.get_previous_rules(edits)
    )
    return rules.carry_over_counters(counters, rules.get_current_rules(edits))


def alarm_backfill(
    spark: SparkSession, data_dir: str, period: timedelta = BACKFILL_PERIOD
) -> DataFrame:
    """Backfill alarms by evaluating the current rules against stored reviews once per ``period``."""
    rule_set = _rules(spark, data_dir)
    raised_alarms = alarms.compute_threshold_alarms(
        rules.match_terms(_load_non_spam_reviews(spark, data_dir), rule_set),
        rule_set,
        period,
    )
    period_start = F.col("batch_start").alias("period_start")
    return raised_alarms.select(
        "rule_id", "alarm_no", "game_id", period_start, "total_hits", "words_freq"
    )


def alarm_threshold_trial(
    spark: SparkSession, data_dir: str, factors: Sequence[int] = TRIAL_FACTORS
) -> DataFrame:
    """Backtest how often each rule fires at multiples of its threshold, to help tune noisy rules."""
    rule_set = _rules(spark, data_dir)
    matches = rules.match_terms(_load_non_spam_reviews(spark, data_dir), rule_set)
    return alarms.backtest_thresholds(matches, rule_set, BACKFILL_PERIOD, factors)


def alarm_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that triggered each alarm, so it can be manually confirmed or dismissed."""
    rule_set = _rules(spark, data_dir)
    return alarms.link_evidence(
        rules.match_terms(_load_non_spam_reviews(spark, data_dir), rule_set), rule_set
    )


def review_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the segmented reviews against the current rules and return the alarm table."""
    raised_alarms = _replay_alarms(spark, data_dir).result()
    return raised_alarms.select(
        "rule_id",
        "batch_start",
        "game_id",
        "game_name",
        "rule_name",
        "words",
        "words_freq",
        "has_sent",
        "is_problem",
    )


def rule_reload_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarms raised when each rule edit takes effect at the next half-hourly reload."""
    raised_alarms = _replay_alarms(spark, data_dir, follow_edit_times=True).result()
    return raised_alarms.select(
        "rule_id", "batch_start", "edit_id", "game_id", "words_freq"
    )


def alarm_counter_recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counters after the alarm job restarts and a batch is redelivered."""
    return _replay_alarms(spark, data_dir, redeliver=True).counters()


def review_monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run review monitoring end to end on the raw feed and return the alarms with their messages."""
    games = ReloadingDimension(
        lambda: _games(spark, data_dir), reviews.GAME_RELOAD_INTERVAL
    )
    rule_set = ReloadingDimension(
        lambda: load_rules(read_table(spark, data_dir, "alarm_rules")),
        rules.RULE_RELOAD_INTERVAL,
    )
    policy = ReloadingDimension(
        lambda: load_policy(spark, data_dir), rules.RULE_RELOAD_INTERVAL
    )
    lexicon = Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))
    feed = spread(read_table(spark, data_dir, "review_feed"))
    job = replay(
        feed,
        lambda output: ReviewMonitoring(
            spark, output, games, lexicon, rule_set, policy
        ),
    )
    return job.result().select(
        "rule_id", "batch_start", "game_id", "words_freq", "total_hits", "message"
    )


def review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel of raw review outcomes, including how many retained reviews match a rule."""
    screened = reviews.screen_reviews(
        spread(read_table(spark, data_dir, "review_feed")), _games(spark, data_dir)
    )
    segmented = reviews.segment_reviews(
        screened, Lexicon.from_word_lists(read_table(spark, data_dir, "word_lists"))
    )
    return insights.compute_daily_funnel(
        segmented, load_policy(spark, data_dir), _rules(spark, data_dir)
    )


def game_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's top ten words in non-spam reviews as candidates for new rules."""
    return insights.get_top_words(
        _load_non_spam_reviews(spark, data_dir), _rules(spark, data_dir)
    )


def missed_keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of rule terms that appear in the review text but are missed because of segmentation."""
    return insights.count_missed_mentions(
        _load_non_spam_reviews(spark, data_dir), _rules(spark, data_dir)
    )


def game_watch_word_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews for every combination of monitored game and watch word, including zero counts."""
    words = watch_words(read_table(spark, data_dir, "word_lists"))
    games = reviews.get_monitored_games(read_table(spark, data_dir, "monitor_games"))
    return insights.count_watch_words_by_game(
        read_table(spark, data_dir, "segmented_reviews"), games, words
    )


def alarm_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay alarm delivery and return each stored alarm with its delivery count, message and current verdict."""
    stored_alarms = read_table(spark, data_dir, "stored_alarms")
    loads = assign_loads_by_arrival(
        stored_alarms.withColumn("arrived_at", F.col("raised_at"))
    ).drop("arrived_at")
    job = replay(
        [loads, read_table(spark, data_dir, "alarm_verdicts")],
        lambda output: AlarmDelivery(spark, output),
    )
    messages_by_alarm = job.messages.read().groupBy("alarm_id")
    delivery_stats = messages_by_alarm.agg(
        F.count("*").alias("deliveries"), F.max("message").alias("message")
    )
    alarms_with_stats = (
        job.result().join(delivery_stats, "alarm_id", "left").fillna({"deliveries": 0})
    )
    return alarms_with_stats.select(
        "alarm_id",
        "rule_id",
        "game_id",
        "has_sent",
        "deliveries",
        "message",
        "is_problem",
        "judged_at",
    )


def alarm_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize confirmed and dismissed alarms and time to verdict per rule, to identify false positives."""
    return summarize_verdicts(
        read_table(spark, data_dir, "stored_alarms"),
        read_table(spark, data_dir, "alarm_verdicts"),
    )
