"""Keyword alarms on a review stream, with counters that persist across restarts and rule edits."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import instant, interval_start, add_duration
from tidewatch.operators import alarms
from tidewatch.operators.aggregates import latest
from tidewatch.operators.layout import cluster_by
from tidewatch.operators.reviews import screen_reviews, segment_reviews
from tidewatch.operators.rules import (
    get_current_rules,
    index_terms,
    match_indexed,
    report_faulty_rules,
    build_rule_timeline,
)
from tidewatch.operators.segmentation import Lexicon
from tidewatch.operators.spam import SpamPolicy
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import AppendTable, KeyedTable
from tidewatch.sources.tables import SCHEMAS
from tidewatch.streaming.job import Sink, StreamJob, cached

ALARM_KEY = ["rule_id", "batch_start"]
ALARM_COUNTS = ["words_freq", "total_hits"]
GRACE_PERIOD = timedelta(minutes=2)


class _IntervalBounds(NamedTuple):
    """The open interval, the latest one with a finalized alarm, and a batch's first and last, in epoch microseconds."""

    clock: int | None
    closed_until: int | None
    first: int | None
    last: int | None
    moved: bool

    @property
    def goes_back(self) -> bool:
        return self.clock is not None and self.first < self.clock

    @property
    def start(self) -> int | None:
        return self.first if self.clock is None or self.goes_back else self.clock

    @property
    def reaches_closed(self) -> bool:
        return self.closed_until is not None and self.start <= self.closed_until


def _is_within_grace_period(clock: Column) -> Column:
    return (F.col("arrived_at") < clock) & (
        F.col("arrived_at") >= add_duration(clock, -GRACE_PERIOD)
    )


def _effective_arrival_time(clock: Column) -> Column:
    return F.when(_is_within_grace_period(clock), clock).otherwise(F.col("arrived_at"))


def _get_latest_alarms(ledger_df: DataFrame) -> DataFrame:
    """Return each alarm in the ledger with its latest counts."""
    return latest(alarms.to_alarm_records(ledger_df), ALARM_KEY, ["total_hits"])


def load_rules(
    edits_df: DataFrame, use_edit_times: bool = False, reports: str | None = None
) -> DataFrame:
    """Load the current rule versions or, with ``use_edit_times``, every version effective from its edit time.

    Invalid rules are logged, and also appended to the ``reports`` table if one is given.
    """
    rules = (
        build_rule_timeline(edits_df) if use_edit_times else get_current_rules(edits_df)
    )
    report_faulty_rules(rules, reports and f"{reports}/loaded_ns={time.time_ns()}")
    return rules


class ReviewAlarms(StreamJob):
    """Filter spam from segmented reviews, count keyword matches, and store an alarm whenever a rule fires.

    A batch's fired alarms and pending counters are committed to the ledger in one write. The alarm table is
    derived from the ledger, so a failure cannot leave them inconsistent. Counters are stored in a table rather
    than in keyed streaming state because an edit must also apply to a rule that receives no new reviews.

    The latest interval is open: further reviews may increase its alarm counts. ``open_alarms`` returns these alarms,
    and each is appended to ``alarms`` exactly once when another interval starts. The ``database`` sink receives them
    immediately and again later, so it must upsert by ``ALARM_KEY`` and update only ``ALARM_COUNTS``.

    A late review up to ``GRACE_PERIOD`` older than the open interval is reassigned to it and recorded in ``moved``.
    Older reviews (which is all of them after a future-dated review) are evaluated in their own interval, unless
    the rule already has an alarm for that interval.
    """

    interval = alarms.ALARM_PERIOD
    input_table = "segmented_reviews"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Callable[[], DataFrame],
        policy_loader: Callable[[], SpamPolicy],
        database: Sink | None = None,
    ):
        super().__init__(spark, output)
        state_fields = "is_open boolean, clock timestamp, closed_until timestamp"
        ledger_schema = f"{alarms.LEDGER_SCHEMA}, game_name string, rule_name string, words string, {state_fields}"
        quarantine_schema = f"{SCHEMAS[self.input_table]}, reason string, pattern_id bigint, reject_date date"
        self.ledger = KeyedTable(spark, self.output / "counters", ledger_schema)
        self.alarms = AppendTable(spark, self.output / "alarms", alarms.ALARM_SCHEMA)
        self.quarantine = AppendTable(
            spark, self.output / "quarantine", quarantine_schema, ["reject_date"]
        )
        late_review_schema = (
            "msg_id bigint, arrived_at timestamp, batch_start timestamp"
        )
        self.moved = AppendTable(spark, self.output / "moved", late_review_schema)
        self._rules = rules
        self._policy = policy_loader
        self._database = database
        self._index_of = lru_cache(maxsize=1)(index_terms)

    def judge(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch as segmented reviews, with a rejection ``reason`` on those excluded from counting."""
        return self._policy().judge(batch_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.judge(batch_df)) as labeled_df:
            self.quarantine.write(
                cluster_by(rejected(labeled_df), "reject_date"), batch_id
            )
            self._count(labeled_df, batch_id)
        ledger_df = self.ledger.read(before=batch_id + 1)
        self.alarms.write(
            _get_latest_alarms(ledger_df.filter(~F.col("is_open"))), batch_id
        )
        if self._database:
            self._database.write(_get_latest_alarms(ledger_df), batch_id)

    def result(self) -> DataFrame:
        return self.alarms.read().unionByName(self.open_alarms())

    def open_alarms(self) -> DataFrame:
        return _get_latest_alarms(self.ledger.read().filter("is_open"))

    def counters(self) -> DataFrame:
        return alarms.get_pending_counters(self.ledger.read())

    def _count(self, labeled_df: DataFrame, batch_id: int) -> None:
        """Write the updated ledger: the counters, alarms fired in this batch, and previously open alarms."""
        rules = self._rules()
        state_df = self.ledger.read(before=batch_id)
        prev_open_df = alarms.filter_fired_alarms(state_df).filter("is_open")
        bounds = self._span(labeled_df, state_df)
        clock, start, last = map(instant, (bounds.clock, bounds.start, bounds.last))
        valid_df = labeled_df.filter(F.col("reason").isNull())
        if bounds.moved:
            self.moved.write(
                valid_df.filter(_is_within_grace_period(clock)).withColumn(
                    "batch_start", clock
                ),
                batch_id,
            )

        adjusted_df = valid_df.withColumn("arrived_at", _effective_arrival_time(clock))
        hits_df = alarms.count_hits_per_period(
            match_indexed(adjusted_df, self._index_of(rules)), self.interval
        )
        valid_from = F.greatest(F.coalesce("valid_from", instant(bounds.first)), start)
        versions_df = rules.withColumn("valid_from", valid_from).filter(
            (F.col("valid_from") <= last)
            & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
        )
        closed_df = None
        if bounds.goes_back or bounds.reaches_closed:
            closed_df = self.alarms.read().filter(
                F.col("batch_start").between(start, last)
            )
            closed_df = (
                closed_df.unionByName(_get_latest_alarms(prev_open_df))
                if bounds.goes_back
                else closed_df
            )

        is_last_interval = F.col("alarm_period") == last
        updated_df = alarms.add_rule_details(
            alarms.build_counter_ledger(
                hits_df, versions_df, state_df, closed=closed_df
            ),
            rules,
        )
        carryover_df = prev_open_df.withColumn(
            "is_open", is_last_interval & F.lit(not bounds.goes_back)
        )
        ledger_df = updated_df.withColumn("is_open", is_last_interval).unionByName(
            carryover_df, allowMissingColumns=True
        )
        self.ledger.replace(
            ledger_df.withColumns(
                {"clock": last, "closed_until": instant(bounds.closed_until)}
            ),
            batch_id,
        )

    def _span(self, labeled_df: DataFrame, state_df: DataFrame) -> _IntervalBounds:
        closed_period = F.when(
            F.col("pending").isNull() & ~F.col("is_open"), F.col("alarm_period")
        )
        state_aggs = [F.max("clock"), F.max(F.greatest("closed_until", closed_period))]
        clock, closed_until = state_df.agg(*map(F.unix_micros, state_aggs)).first()
        interval = F.unix_micros(
            interval_start(_effective_arrival_time(instant(clock)), self.interval)
        )
        stats = labeled_df.agg(
            F.min(interval),
            F.max(interval),
            F.count_if(_is_within_grace_period(instant(clock))),
        ).first()
        first, last = (clock if bound is None else bound for bound in stats[:2])
        return _IntervalBounds(clock, closed_until, first, last, moved=stats[2] > 0)


class ReviewMonitoring(ReviewAlarms):
    """Generate alarms from raw JSON reviews in a single streaming query, with no intermediate topic."""

    input_table = "review_feed"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        games: Callable[[], DataFrame],
        lexicon: Lexicon,
        rules: Callable[[], DataFrame],
        policy_loader: Callable[[], SpamPolicy],
        database: Sink | None = None,
    ):
        super().__init__(spark, output, rules, policy_loader, database)
        self._games, self._lexicon = games, lexicon

    def judge(self, batch_df: DataFrame) -> DataFrame:
        screened_df = screen_reviews(batch_df, self._games()).filter(
            ~F.col("reason").eqNullSafe("unmonitored")
        )
        segmented_df = segment_reviews(screened_df, self._lexicon).withColumnRenamed(
            "reason", "invalid"
        )
        labeled_df = (
            super()
            .judge(segmented_df)
            .withColumn("reason", F.coalesce("invalid", "reason"))
        )
        return labeled_df.select(
            *batch_df.columns, "game_id", "review_seg", "reason", "pattern_id"
        )
