"""Keyword alarms: counters that accumulate across periods, then fire and reset at a threshold.

A reset discards the excess, so when a rule fires depends on when it last fired, which no window function
can express. The work is therefore done in two steps. Spark first aggregates the matches to one count per rule,
period and word; that step handles all the data volume. Each rule's counts are then processed in time order.
Their number depends on elapsed time, not on the traffic of the rule's game, and they are streamed from a sorted
partition with only one rule's state in memory at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.functions.strict_json import encode_object
from tidewatch.functions.text import format_counts, render_template
from tidewatch.functions.times import instant, interval_start
from tidewatch.operators.joins import salted_join
from tidewatch.operators.rules import min_hits_to_fire
from tidewatch.session import materialize

ALARM_PERIOD = timedelta(seconds=3)

# The alarm message template, and the flags that mark an alarm as not yet sent and not yet manually reviewed.
ALARM_MESSAGE = "[Alarm] 游戏{game_name}报警: {rule_name} (rule_id: {rule_id})"
NOT_SENT = 0
NOT_REVIEWED = -1

# A ledger has one row per fired alarm, and one per active rule with its pending counts after the last period.
# The alarm columns describe the fired alarm or, on a pending row, the rule's latest alarm.
LEDGER_SCHEMA = """
    rule_id bigint, factor int, edit_id bigint, game_id bigint, pending map<string, bigint>,
    alarm_no bigint, alarm_period timestamp, alarm_counts map<string, bigint>
"""
ALARM_SCHEMA = """
    rule_id bigint, alarm_no bigint, batch_start timestamp, edit_id bigint, game_id bigint, game_name string,
    rule_name string, words string, words_freq string, total_hits bigint, message string,
    has_sent int, is_problem int
"""

# Rule event kinds, in the order they are applied within a period. Events are flat rows, which serialize to Python
# much faster than nested ones: the text column holds the word for a count, and a JSON object for the first two kinds.
_STORED, _VERSION, _CLOSED, _COUNT = range(4)
_EVENT_COLUMNS = ("rule_id", "factor", "period", "kind", "text", "hits")
_MIN_PERIOD = -(2**63)
_ROWS_PER_BATCH = 10_000


@dataclass
class _RuleState:
    """The state of one rule between two periods."""

    game_id: int | None = None
    pending: dict[str, int] = field(default_factory=dict)
    alarm_no: int = 0
    alarm_period: int | None = None
    alarm_counts: dict[str, int] = field(default_factory=dict)
    edit_id: int | None = None
    needed: int | None = None

    def adopt(self, edit_id: int, game_id: int, terms: list[str], needed: int) -> None:
        """Switch to another rule version, keeping the counts whose game and word are unchanged."""
        retained_counts = self.pending if game_id == self.game_id else {}
        self.pending = {term: retained_counts.get(term, 0) for term in terms}
        self.edit_id, self.game_id, self.needed = edit_id, game_id, needed

    def count(
        self,
        periods: np.ndarray,
        words: pa.Array,
        hits: np.ndarray,
        eval_rows: np.ndarray,
    ) -> Iterator[tuple]:
        """Accumulate a run of counts, evaluate the rule after each of ``eval_rows``, and yield a ledger row per alarm.

        When a rule fires depends only on its running total, so each alarm is found with one binary search.
        """
        terms = list(self.pending)
        term_idx = (
            pc.index_in(words, pa.array(terms, words.type)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_idx >= 0)
        totals = (
            sum(self.pending.values())
            + np.cumsum(np.where(term_idx >= 0, hits, 0))[eval_rows]
        )
        fired = (
            [] if self.edit_id is None else self._crossings(periods[eval_rows], totals)
        )

        sums = np.zeros((len(fired) + 1, len(terms)), np.int64)
        sums[0] = list(self.pending.values())
        np.add.at(
            sums,
            (np.searchsorted(eval_rows[fired], matched), term_idx[matched]),
            hits[matched],
        )
        for period, counts in zip(periods[eval_rows[fired]].tolist(), sums):
            if period == self.alarm_period:
                counts += [self.alarm_counts.get(term, 0) for term in terms]
            self.alarm_no += period != self.alarm_period
            self.alarm_period, self.alarm_counts = period, dict(
                zip(terms, counts.tolist())
            )
            yield self.ledger_row(None)
        self.pending = dict(zip(terms, sums[-1].tolist()))

    def _crossings(self, periods: np.ndarray, totals: np.ndarray) -> list[int]:
        # If a period already fired in an earlier micro-batch, its remaining hits belong to the same alarm.
        continues_alarm = (
            len(periods) and periods[0] == self.alarm_period and totals[0] > 0
        )
        crossings = []
        idx = 0 if continues_alarm else totals.searchsorted(max(self.needed, 1))
        while idx < len(totals):
            crossings.append(idx)
            idx = totals.searchsorted(totals[idx] + max(self.needed, 1))
        return crossings

    def ledger_row(self, pending: dict[str, int] | None) -> tuple:
        return (
            self.edit_id,
            self.game_id,
            pending,
            self.alarm_no,
            self.alarm_period,
            self.alarm_counts,
        )


def _iter_event_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted events into runs of complete periods, yielding each with its ``(rule_id, factor)`` key."""
    carryover = None
    for batch in chain(batches, [None]):
        parts = [part for part in (carryover, batch) if part is not None]
        if not parts:
            return
        rows = pa.concat_batches(parts)
        rule, factor, period = (
            rows[name].to_numpy() for name in ("rule_id", "factor", "period")
        )
        new_key = (rule[1:] != rule[:-1]) | (factor[1:] != factor[:-1])
        # The last period may continue in the next batch.
        stop = (
            len(rows)
            if batch is None
            else np.flatnonzero(new_key | (period[1:] != period[:-1])).max(initial=-1)
            + 1
        )
        starts = np.flatnonzero(np.append(True, new_key)[:stop]).tolist()
        for start, end in pairwise([*starts, stop]):
            yield (int(rule[start]), int(factor[start])), rows[start:end]
        carryover = rows[stop:]


def _evaluate_rule(runs: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Process one rule's events in order and yield its ledger rows."""
    state = _RuleState()
    for run in runs:
        period, kind, hits = (
            run[name].to_numpy() for name in ("period", "kind", "hits")
        )
        eval_mask = np.append(period[1:] != period[:-1], True) & ~np.isin(
            period, period[kind == _CLOSED], kind="sort"
        )
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(kind <= _VERSION).tolist(), len(run)})
        ):
            if kind[start] == _STORED:
                state = _RuleState(**json.loads(run["text"][start].as_py()))
            elif kind[start] == _VERSION:
                state.adopt(**json.loads(run["text"][start].as_py()))
            span = slice(start, stop)
            if hits[span].any() or (
                state.needed is not None and sum(state.pending.values()) >= state.needed
            ):
                yield from state.count(
                    period[span],
                    run["text"][span],
                    hits[span],
                    np.flatnonzero(eval_mask[span]),
                )
    if state.edit_id is not None and state.pending:
        yield state.ledger_row(state.pending)


def _to_events(df: DataFrame, kind: int, period: Column, text: Column) -> DataFrame:
    period_micros = F.coalesce(F.unix_micros(period), F.lit(_MIN_PERIOD))
    hits = F.col("hits") if kind == _COUNT else F.lit(0)
    return df.select("rule_id", "factor", period_micros, F.lit(kind), text, hits).toDF(
        *_EVENT_COLUMNS
    )


def count_hits_per_period(matches: DataFrame, period_length: timedelta) -> DataFrame:
    """Count the matching reviews per rule, ``period`` and word, as ``hits``."""
    period = interval_start(F.col("arrived_at"), period_length).alias("period")
    return matches.groupBy("rule_id", period, "word").agg(F.count("*").alias("hits"))


def build_counter_ledger(
    hits: DataFrame,
    rules: DataFrame,
    previous_ledger: DataFrame | None = None,
    factors: Sequence[int] = (1,),
    closed: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger by adding ``hits`` to the counters, period by period.

    Each version in ``rules`` takes effect at its ``valid_from``, keeps the counts whose game and word are
    unchanged, and is evaluated immediately. ``previous_ledger`` is the state to resume from. Each of ``factors``
    is an independent run with the thresholds multiplied by it. A rule is not evaluated in a ``batch_start`` that
    ``closed`` lists for it; those hits carry over to the next evaluation.
    """
    factor_col = F.explode(F.lit(list(factors)))
    version = encode_object(
        "edit_id", "game_id", "terms", needed=min_hits_to_fire() * F.col("factor")
    )
    counts = _to_events(
        hits.withColumn("factor", factor_col), _COUNT, F.col("period"), F.col("word")
    )
    events = counts.union(
        _to_events(
            rules.withColumn("factor", factor_col),
            _VERSION,
            F.col("valid_from"),
            version,
        )
    )
    if previous_ledger is not None:
        fired_at = F.unix_micros("alarm_period")
        state = encode_object(
            "game_id", "pending", "alarm_no", "alarm_counts", alarm_period=fired_at
        )
        events = events.union(
            _to_events(
                previous_ledger.where(F.col("pending").isNotNull()),
                _STORED,
                instant(None),
                state,
            )
        )
    if closed is not None:
        closed_periods = closed.withColumn("factor", factor_col)
        events = events.union(
            _to_events(closed_periods, _CLOSED, F.col("batch_start"), F.lit(None))
        )

    schema = to_arrow_schema(StructType.fromDDL(LEDGER_SCHEMA))

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs_by_key = groupby(_iter_event_runs(batches), key=itemgetter(0))
        ledger = (
            key + row
            for key, runs in runs_by_key
            for row in _evaluate_rule(map(itemgetter(1), runs))
        )
        while chunk := list(islice(ledger, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    sorted_events = events.repartition("rule_id", "factor").sortWithinPartitions(
        "rule_id", "factor", "period", "kind"
    )
    return sorted_events.mapInArrow(evaluate_partition, LEDGER_SCHEMA)


def filter_fired_alarms(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that represent fired alarms."""
    return ledger.where(F.col("pending").isNull())


def _total(counts_col: str) -> Column:
    return F.aggregate(
        F.map_values(counts_col),
        F.lit(0).cast("bigint"),
        lambda total, count: total + count,
    )


def add_rule_details(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the game name, rule name and words from each ledger row's rule version."""
    return ledger.join(
        rules.select("edit_id", "game_name", "rule_name", "words"), "edit_id"
    )


def to_alarm_records(enriched_ledger: DataFrame) -> DataFrame:
    """Convert the fired alarms in a ledger with rule details to alarm table rows."""
    return filter_fired_alarms(enriched_ledger).select(
        "rule_id",
        "alarm_no",
        F.col("alarm_period").alias("batch_start"),
        "edit_id",
        "game_id",
        "game_name",
        "rule_name",
        "words",
        format_counts(F.col("alarm_counts")).alias("words_freq"),
        _total("alarm_counts").alias("total_hits"),
        render_template(ALARM_MESSAGE).alias("message"),
        F.lit(NOT_SENT).alias("has_sent"),
        F.lit(NOT_REVIEWED).alias("is_problem"),
    )


def get_pending_counters(ledger: DataFrame) -> DataFrame:
    """Return the hits per rule and word since the last alarm, with the rule's alarm count and last alarm period."""
    return ledger.select(
        "game_id",
        "rule_id",
        F.explode("pending").alias("word", "pending_hits"),
        F.col("alarm_no").alias("alarms"),
        F.col("alarm_period").alias("last_alarm_batch"),
    )


def compute_threshold_alarms(
    matches: DataFrame, rules: DataFrame, period: timedelta = ALARM_PERIOD
) -> DataFrame:
    """Compute the alarms that ``rules`` raise on stored matches when evaluated after every ``period``."""
    return to_alarm_records(
        add_rule_details(
            build_counter_ledger(count_hits_per_period(matches, period), rules), rules
        )
    )


def backtest_thresholds(
    matches: DataFrame, rules: DataFrame, period: timedelta, factors: Sequence[int]
) -> DataFrame:
    """Return each rule's alarm count and first and last alarm periods with its threshold scaled by each factor."""
    ledger = build_counter_ledger(
        count_hits_per_period(matches, period), rules, factors=factors
    )
    summary = ledger.groupBy("rule_id", "factor").agg(
        F.max("alarm_no").alias("alarms"),
        F.min("alarm_period").alias("first_period"),
        F.max("alarm_period").alias("last_period"),
    )
    trial_threshold = F.col("threshold").cast("bigint") * F.col("factor")
    return summary.join(rules.select("rule_id", "threshold"), "rule_id").select(
        "rule_id",
        "factor",
        trial_threshold.alias("trial_threshold"),
        "alarms",
        "first_period",
        "last_period",
    )


def link_evidence(
    matches: DataFrame, rules: DataFrame, period: timedelta = ALARM_PERIOD
) -> DataFrame:
    """Return the matched words per rule and review, and the alarm the review contributed to, if one has fired."""
    grouped = matches.groupBy(
        "rule_id", "msg_id", interval_start(F.col("arrived_at"), period).alias("period")
    )
    reviews = materialize(
        grouped.agg(F.sort_array(F.collect_list("word")).alias("matched_words"))
    )
    # When a rule fires depends only on its total, so all its words are counted under one placeholder term.
    totals = materialize(
        reviews.groupBy("rule_id", "period").agg(
            F.sum(F.size("matched_words")).alias("hits")
        )
    )
    single_term_rules = rules.withColumns(
        {"threshold": min_hits_to_fire(), "terms": F.array(F.lit("any"))}
    )
    alarms = filter_fired_alarms(
        build_counter_ledger(totals.withColumn("word", F.lit("any")), single_term_rules)
    )
    lookahead_window = Window.partitionBy("rule_id").orderBy(F.desc("period"))
    next_alarms = (
        alarms.select("rule_id", F.col("alarm_period").alias("period"), "alarm_period")
        .unionByName(totals, allowMissingColumns=True)
        .withColumn("alarm_batch_start", F.min("alarm_period").over(lookahead_window))
        .where(F.col("hits").isNotNull())
        .select("rule_id", "period", "alarm_batch_start")
    )
    joined = salted_join(reviews, materialize(next_alarms), ["rule_id", "period"])
    return joined.select("rule_id", "msg_id", "alarm_batch_start", "matched_words")
