"""Machine learning on reviews: a time-based holdout split, a count-based spam model and AUC evaluation.

Training is an aggregation and prediction is a join, so each needs one pass over the reviews and the model may
be as large as a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.markup import strip_tags
from tidewatch.functions.times import add_duration
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.ranking import running_sum
from tidewatch.session import materialize

HOLDOUT_PERIOD = timedelta(days=7)
# Pseudo-count given to the overall rate when smoothing the rate of a rare character bigram.
_PRIOR_WEIGHT = 2


def split_by_time(
    df: DataFrame, now: Column, holdout: timedelta = HOLDOUT_PERIOD
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows, which arrived more than ``holdout`` before ``now``, and the later holdout rows."""
    is_training = F.col("arrived_at") < add_duration(now, -holdout)
    return df.filter(is_training), df.filter(~is_training)


def _smoothed_rate(successes: Column, trials: Column, prior: float) -> Column:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _character_bigrams() -> Column:
    """Extract the distinct character bigrams of ``review`` after stripping its tags.

    Newline padding marks the start and end of the review. Digits are masked because spammers vary them.
    """
    text = F.concat(
        F.lit("\n"),
        F.regexp_replace(strip_tags(F.col("review")), "[1-9]", "0"),
        F.lit("\n"),
    )
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), 1))


@dataclass(frozen=True)
class SpamModel:
    """A model of the spam rate among the reviews that contain each character bigram.

    Bigrams do not depend on a segmenter, whose vocabulary rarely covers spam terms. One indicative word makes a
    review spam however much normal text surrounds it, so a review's score is the highest rate of its bigrams.
    """

    pairs: DataFrame
    spam_rate: float

    @classmethod
    def train(cls, reviews: DataFrame) -> SpamModel:
        """Train on deduplicated ``review`` and ``is_spam``, so repeated spam cannot inflate ordinary words' rates."""
        examples = materialize(reviews.select("review", "is_spam").distinct())
        spam_count = F.count_if("is_spam")
        total_count = F.count("*")
        spam_rate = examples.agg(_smoothed_rate(spam_count, total_count, 0.5)).first()[
            0
        ]
        bigram_rates = (
            examples.select("is_spam", F.explode(_character_bigrams()).alias("pair"))
            .groupBy("pair")
            .agg(_smoothed_rate(spam_count, total_count, spam_rate).alias("rate"))
        )
        return cls(
            prepare_lookup_table(bigram_rates.filter(F.col("rate") > spam_rate)),
            spam_rate,
        )

    def score(self, reviews: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each review's ``msg_id``, any ``extra_columns`` and a ``spam_score`` between 0 and 1."""
        bigrams = reviews.select(
            "msg_id",
            *extra_columns,
            F.explode_outer(_character_bigrams()).alias("pair"),
        )
        score = F.greatest(F.max("rate"), F.lit(self.spam_rate))
        return (
            bigrams.join(self.pairs, "pair", "left")
            .groupBy("msg_id", *extra_columns)
            .agg(score.alias("spam_score"))
        )


def area_under_curve(
    df: DataFrame, label_column: str, score_column: str
) -> float | None:
    """Compute the ROC AUC, counting ties as half. Return ``None`` unless both classes are present."""
    counts_by_score = df.groupBy(score_column).agg(
        F.count_if(label_column).alias("positives"),
        F.count_if(~F.col(label_column)).cast("double").alias("negatives"),
    )
    cumulative = running_sum(
        counts_by_score, "up_to_here", F.col("negatives"), [], [score_column]
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("up_to_here") - F.col("negatives") / 2)
    )
    return cumulative.agg(
        F.try_divide(u_statistic, F.sum("positives") * F.sum("negatives"))
    ).first()[0]
