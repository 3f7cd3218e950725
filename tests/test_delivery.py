"""Tests for alarm delivery, reviewer verdicts and point-in-time event counts."""

import random
from datetime import timedelta
from statistics import median

import pytest

from tests.models import epoch_ms
from tests.support import assert_same_rows, at, run_batches_with_restarts, to_row_tuples
from tidewatch.operators.frequency import count_prior_events
from tidewatch.operators.history import Retention
from tidewatch.operators.ranking import exact_medians
from tidewatch.session import overridden
from tidewatch.sources.feeds import union_streams
from tidewatch.streaming.delivery import AlarmDelivery


def alarm(alarm_id, has_sent=0, is_problem=-1):
    return alarm_id, at(10), 3, "lag", 7, None, "x y", "x:2 y:0", has_sent, is_problem


@pytest.fixture
def batch(table):
    return lambda alarms, verdicts: union_streams(
        [table("stored_alarms", alarms), table("alarm_verdicts", verdicts)]
    )


def test_delivery_sends_alarms_once_and_applies_latest_verdict(spark, batch, tmp_path):
    first_batch = batch(
        [alarm(1), alarm(2, has_sent=1)],
        [(1, at(5), 3, 1), (2, at(20), 1, 0), (3, at(30), 1, 7)],
    )
    second_batch = batch(
        [alarm(1), alarm(3)],
        [(4, at(15), 1, 1), (5, at(15), 99, 1), (6, at(15), None, 1)],
    )
    job = run_batches_with_restarts(
        lambda: AlarmDelivery(spark, str(tmp_path)), [first_batch, second_batch]
    )
    assert_same_rows(
        job.result(),
        [(*alarm(1, 1, 0), at(20)), (*alarm(2, 1), None), (*alarm(3, 1, 1), at(5))],
    )
    assert_same_rows(
        job.messages.read(),
        [(alarm_id, "[Alarm] 游戏报警: lag (rule_id: 3)") for alarm_id in (1, 3)],
    )
    assert_same_rows(
        job.rejected.read().select("verdict_id", "reason"),
        [(3, "bad_value"), (6, "no_alarm_id")],
    )


def test_alarm_is_marked_sent_only_after_successful_delivery(spark, batch, tmp_path):
    class FlakySender:
        def __init__(self):
            self.failures, self.sent = 3, []

        def write(self, df, batch_id):
            self.failures -= 1
            if self.failures >= 0:
                raise ConnectionError("the gateway is down")
            self.sent += to_row_tuples(df.select("alarm_id"))

    sender = FlakySender()
    batch_df = batch([alarm(1)], [])
    job = AlarmDelivery(spark, str(tmp_path), sender, pauses=[0])
    with pytest.raises(ConnectionError):
        job.process(batch_df, 0)
    assert job.result().count() == 0
    job.process(batch_df, 0)
    assert sender.sent == [(1,)] and to_row_tuples(job.result().select("has_sent")) == [
        (1,)
    ]


def test_medians_are_exact(table):
    rng = random.Random(0)
    values_by_key = {
        key: [rng.randrange(6) for _ in range(key)] for key in range(1, 30)
    }
    df = table(
        "key int, value bigint",
        [
            (key, value)
            for key in range(30)
            for value in [None, *values_by_key.get(key, [])]
        ],
    )
    assert_same_rows(
        exact_medians(df, ["key"], "value"),
        [(key, float(median(values))) for key, values in values_by_key.items()],
    )


@pytest.mark.parametrize("rows_per_task", [50, 10_000])
def test_prior_event_counts_use_only_earlier_arrivals_regardless_of_partitioning(
    spark, table, rows_per_task
):
    rng = random.Random(0)
    retention = Retention(cap=4, horizon=timedelta(minutes=5))
    arrival_times = [at(minutes=rng.randrange(0, 200, 5)) for _ in range(300)]
    events = [
        (
            msg_id,
            arrived_at,
            epoch_ms(arrived_at) + 150_000 * rng.randint(-9, 4),
            rng.choice("aaaab"),
            rng.choice([1, 1, 1, 2]),
        )
        for msg_id, arrived_at in enumerate(arrival_times)
    ]
    events_with_duplicates = [*events, *events[:20]]
    expected = []
    for msg_id, arrived_at, _, *user_item in events:
        prior_times = [
            event[2]
            for event in events_with_duplicates
            if list(event[3:]) == user_item and event[1] < arrived_at
        ]
        retained_times = sorted(
            event_ms
            for event_ms in prior_times
            if event_ms >= epoch_ms(arrived_at - retention.horizon)
        )[-4:]
        expected.append(
            (
                msg_id,
                *user_item,
                len(retained_times),
                min(retained_times, default=None),
                max(retained_times, default=None),
            )
        )
    df = table(
        "msg_id bigint, arrived_at timestamp, event_ms bigint, user_name string, item bigint",
        events_with_duplicates,
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(count_prior_events(df, retention, rows_per_task), expected)
