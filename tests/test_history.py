import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.support import (
    assert_same_rows,
    at,
    run_batches_with_restarts,
    get_executed_plan,
    to_row_tuples,
)
from tidewatch.operators import behavior, expiry
from tidewatch.operators.history import Retention
from tidewatch.streaming.behavior import FrequencyBuffers, UserHistories

EVENTS_SCHEMA = "arrived_at timestamp, msg_id bigint, user_name string, item bigint, event_ms bigint"
HORIZON_MS = 72 * 3_600_000
NOW_MS = models.epoch_ms(at())


@pytest.fixture(scope="module")
def events():
    """Generate events with gaps and ages at or near the retention limits, plus duplicates and future timestamps."""
    rng, rows = random.Random(0), []
    gaps_ms = [0, 0, 1, 1000, 4000, 86_400_000] * 3 + [HORIZON_MS, HORIZON_MS + 1]
    for user in range(60):
        arrived_at = at(days=rng.choice([27, 28, 30]), milliseconds=rng.choice([0, -1]))
        for _ in range(rng.randint(1, 30)):
            age_ms = rng.choice(
                [0, 5, HORIZON_MS, HORIZON_MS + 1, HORIZON_MS + 4000, -9 * HORIZON_MS]
            )
            rows += [
                (
                    arrived_at,
                    len(rows),
                    f"u{user}",
                    rng.randrange(2),
                    models.epoch_ms(arrived_at) - age_ms,
                )
            ] * rng.randint(1, 2)
            arrived_at -= timedelta(milliseconds=rng.choice(gaps_ms))
    return sorted(rows)


def split_into_batches(table, events, count):
    feed = [
        (msg_id, arrived_at, None, f"{event_ms}\t{user}\t{item}")
        for arrived_at, msg_id, user, item, event_ms in events
    ]
    feed.append((-1, at(days=30), None, "made-up malformed line"))
    batch_size = len(feed) // count + 1
    return [
        table("behavior_feed", feed[start : start + batch_size])
        for start in range(0, len(feed), batch_size)
    ]


def test_retention_cap_is_per_item_and_horizon_is_inclusive(table):
    item_times = (
        [(1, NOW_MS + offset) for offset in range(30)]
        + [(2, NOW_MS - HORIZON_MS)] * 2
        + [(3, NOW_MS - HORIZON_MS - 1)]
    )
    df = table(EVENTS_SCHEMA, [(at(), 0, "u", *entry) for entry in item_times])
    recent_events = Retention().recent(df, F.lit(at()))
    assert (
        get_executed_plan(recent_events).count("WindowGroupLimit") == 2
    ), "the cap applies before the shuffle too"
    assert_same_rows(recent_events.select("item", "event_ms"), item_times[5:32])
    assert Retention().recent(df, F.lit(at(microseconds=1))).count() == 25
    expected_activity = [(1, 1, 25, 1, NOW_MS + 29), (2, 1, 2, 0, NOW_MS - HORIZON_MS)]
    assert_same_rows(Retention().item_activity(df, F.lit(at())), expected_activity)


def test_rewrite_updates_only_active_users_and_allows_empty_histories(table):
    old_events = table(
        EVENTS_SCHEMA,
        [
            (at(), 0, user, 1, NOW_MS - HORIZON_MS)
            for user in ("idle", "emptied", "active")
        ],
    )
    new_events = table(
        EVENTS_SCHEMA, [(at(1), 0, "emptied", 1, 0), (at(1), 0, "active", 2, NOW_MS)]
    )
    rewritten = Retention().rewrite(
        Retention().histories(old_events, F.lit(at())), new_events, F.lit(at(1))
    )
    assert_same_rows(rewritten, [("emptied", []), ("active", [(2, NOW_MS)])])


@pytest.mark.parametrize("batches", [1, 5])
def test_user_histories_match_per_event_reference_model(
    spark, table, tmp_path, events, batches
):
    micro_batches = split_into_batches(table, events, batches)
    job = run_batches_with_restarts(
        lambda: UserHistories(spark, str(tmp_path), retention=Retention(cap=3)),
        micro_batches,
    )
    assert_same_rows(job.result(), models.user_histories(events, at(days=30), cap=3))
    assert to_row_tuples(job.rejected.read().select("msg_id", "reason")) == [
        (-1, "short")
    ]


def test_store_receives_full_history_for_changed_users_only(spark, table, tmp_path):
    @contextmanager
    def open_store(partition_id):
        def send(chunk):
            for row in chunk.to_pylist():
                with (tmp_path / row["store_key"]).open("a") as sizes_file:
                    sizes_file.write(str(len(row["history"])))

        yield send

    job = UserHistories(spark, str(tmp_path / "out"), store=open_store)
    for batch_id, users in enumerate(["ab", "a"]):
        job.process(
            table(
                "behavior_feed",
                [(0, at(), None, f"{NOW_MS}\t{user}\t1") for user in users],
            ),
            batch_id,
        )
    assert [(tmp_path / key).read_text() for key in ("a_freq", "b_freq")] == ["12", "1"]


@pytest.mark.parametrize("batches", [1, 5])
def test_frequency_buffers_match_per_interval_reference_model(
    spark, table, tmp_path, events, batches
):
    job = run_batches_with_restarts(
        lambda: FrequencyBuffers(spark, str(tmp_path), Retention(cap=4)),
        split_into_batches(table, events, batches),
    )
    assert_same_rows(job.result(), models.frequency_buffers(events, cap=4))


def test_buffer_evicts_only_leading_expired_events(table):
    rows = [
        (at(), 1, "u", 1, 1),
        (at(), 2, "u", 1, NOW_MS),
        (at(), 3, "u", 1, 3),
        (at(3), 4, "u", 1, 4),
    ]
    assert to_row_tuples(
        Retention().buffers(table(EVENTS_SCHEMA, rows), timedelta(seconds=3))
    ) == [("u", 1, (NOW_MS, 3, 4))]


def test_key_expiry_is_independent_of_batch_boundaries(table, events):
    value_columns = ["msg_id", "item", "event_ms"]
    batches = table(EVENTS_SCHEMA, events[:700]), table(EVENTS_SCHEMA, events[700:])
    first_spans, second_spans = (
        expiry.apply_writes(batch, "user_name", value_columns, models.TTL)
        for batch in batches
    )
    merged_spans = expiry.merge_ttl_spans(
        first_spans.union(second_spans), "user_name", value_columns
    ).filter(expiry.is_unexpired(F.lit(at(days=30))))
    actual = merged_spans.select(
        "user_name", "item", "event_ms", "created_at", "expires_at", "writes"
    )
    assert_same_rows(actual, models.build_user_snapshot(events, at(days=30)))


def test_sketches_are_accurate_on_large_groups_and_ignore_duplicates(spark):
    df = spark.range(200_000).select(
        F.lit(at()).alias("arrived_at"),
        F.col("id").cast("string").alias("user_name"),
        F.lit(1).alias("item"),
        (NOW_MS - F.col("id")).alias("event_ms"),
    )
    user_estimate = behavior.estimate_item_users(df).first().user_estimate
    assert user_estimate == pytest.approx(200_000, rel=0.04)
    assert (
        user_estimate
        == behavior.estimate_item_users(df.union(df).repartition(3))
        .first()
        .user_estimate
    )
    quantiles = behavior.estimate_delay_quantiles(df, timedelta(hours=72)).first()[3:]
    assert quantiles == pytest.approx((1e5, 1.8e5, 1.98e5), abs=200)
