"""Spam filter queries over a data directory: classification, quarantine and pattern effectiveness."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.aggregates import get_time_range
from tidewatch.operators.layout import spread
from tidewatch.operators.learning import SpamModel, area_under_curve, split_by_time
from tidewatch.operators.spam import SpamPolicy, build_pattern_report
from tidewatch.session import materialize, new_scratch_path
from tidewatch.sources.exports import quarantine, rejected
from tidewatch.sources.tables import read_table

log = logging.getLogger(__name__)


def load_policy(spark: SparkSession, data_dir: str) -> SpamPolicy:
    """Load the spam policy from the data directory's ``spam_patterns`` table."""
    return SpamPolicy.from_table(read_table(spark, data_dir, "spam_patterns"))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "segmented_reviews"))


def _classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_policy(spark, data_dir).judge(_read_reviews(spark, data_dir))


def spam_pattern_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the macros in each spam pattern and report whether the pattern is usable."""
    return build_pattern_report(read_table(spark, data_dir, "spam_patterns"))


def review_spam_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first spam check each review fails, if any, and the pattern that triggered it."""
    policy = load_policy(spark, data_dir)
    classified_df = policy.judge(_read_reviews(spark, data_dir))
    return classified_df.join(policy.topics(spark), "pattern_id", "left").select(
        "msg_id", "reason", "pattern_id", "topic"
    )


def spam_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pattern's total, deciding and exclusive review matches to identify unused and redundant patterns."""
    return load_policy(spark, data_dir).pattern_hits(_read_reviews(spark, data_dir))


def spam_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected reviews by date for inspection. The write runs twice to show that it is idempotent."""
    columns = [
        "msg_id",
        "reject_date",
        "reason",
        "game_id",
        "game_name",
        "review",
        "review_seg",
    ]
    rejected_df = materialize(
        rejected(_classify_reviews(spark, data_dir)).select(*columns)
    )
    path = new_scratch_path(spark, "quarantine")
    quarantine(rejected_df, path)
    return quarantine(rejected_df, path)


def learned_spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's reviews with a spam model trained on earlier verdicts, and log the ROC AUC."""
    _, end_time = get_time_range(read_table(spark, data_dir, "segmented_reviews"))
    pattern_checked_df = _classify_reviews(spark, data_dir).filter(
        F.col("reason").isNull() | (F.col("reason") == "pattern")
    )
    labelled_df = pattern_checked_df.select(
        "msg_id", "arrived_at", "review", F.col("reason").isNotNull().alias("is_spam")
    )
    train_df, test_df = split_by_time(materialize(labelled_df), end_time)
    scored_df = materialize(SpamModel.train(train_df).score(test_df, "is_spam"))
    log.info(
        "Held-out area under the ROC curve: %s",
        area_under_curve(scored_df, "is_spam", "spam_score"),
    )
    return scored_df
