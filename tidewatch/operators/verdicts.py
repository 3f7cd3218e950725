"""Validate reviewers' verdicts on stored alarms and summarize them per rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.alarms import NOT_REVIEWED
from tidewatch.operators.ranking import exact_medians
from tidewatch.session import store

# The is_problem values a reviewer uses to mark an alarm as a false positive or a true positive.
DISMISSED, CONFIRMED = 0, 1

VERDICT_TYPE = "struct<arrived_at: timestamp, verdict_id: bigint, is_problem: int>"
_RULE_KEY = ["game_id", "rule_id"]


def validate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid verdicts: ``bad_value`` or ``no_alarm_id``."""
    has_valid_value = (
        F.col("is_problem").isin(CONFIRMED, DISMISSED, NOT_REVIEWED).eqNullSafe(True)
    )
    return verdicts.withColumn(
        "reason",
        F.when(~has_valid_value, "bad_value").when(
            F.col("alarm_id").isNull(), "no_alarm_id"
        ),
    )


def verdict() -> Column:
    """Return the verdict as a sortable struct, so that ``max`` selects the latest one."""
    return F.struct("arrived_at", "verdict_id", "is_problem")


def summarize_verdicts(alarms: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Summarize final alarm verdicts and the median time to first decision for each game and rule.

    If a decision arrived before its alarm was stored, the wait time is clamped to 0.
    """
    decided_at = F.when(F.col("is_problem") != NOT_REVIEWED, F.col("arrived_at"))
    alarm_verdicts = (
        validate_verdicts(verdicts)
        .filter(F.col("reason").isNull())
        .groupBy("alarm_id")
        .agg(
            F.max(verdict())["is_problem"].alias("judged"),
            F.min(decided_at).alias("decided_at"),
        )
    )
    wait_micros = F.unix_micros("decided_at") - F.unix_micros("raised_at")
    outcomes = store(
        alarms.join(alarm_verdicts, "alarm_id", "left").select(
            *_RULE_KEY,
            F.coalesce("judged", "is_problem").alias("final"),
            F.when(wait_micros < 0, 0).otherwise(wait_micros).alias("wait"),
        )
    )
    confirmed_count, dismissed_count = (
        F.count_if(F.col("final") == value) for value in (CONFIRMED, DISMISSED)
    )
    counts = outcomes.groupBy(*_RULE_KEY).agg(
        F.count("*").alias("alarms"),
        confirmed_count.alias("confirmed"),
        dismissed_count.alias("dismissed"),
        (F.count("*") - confirmed_count - dismissed_count).alias("unconfirmed"),
        F.try_divide(confirmed_count, confirmed_count + dismissed_count).alias(
            "confirmed_share"
        ),
    )
    report = counts.join(exact_medians(outcomes, _RULE_KEY, "wait"), _RULE_KEY, "left")
    return report.select(
        *counts.columns, (F.col("median") / 1e6).alias("median_wait_s")
    )
