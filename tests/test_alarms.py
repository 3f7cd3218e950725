import random
import uuid
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import models
from tests.support import (
    assert_same_rows,
    at,
    run_batches_with_restarts,
    random_texts,
    to_row_tuples,
)
from tidewatch.operators import alarms, rules
from tidewatch.operators.spam import SpamPolicy
from tidewatch.session import overridden
from tidewatch.sources.feeds import read_feed_stream
from tidewatch.sources.jdbc import JdbcTable
from tidewatch.streaming.alarms import ALARM_COUNTS, ALARM_KEY, ReviewAlarms, load_rules
from tidewatch.streaming.job import ReloadingDimension

SUM, MEAN = 1, 0


def make_rule_edit(
    edit_id,
    words,
    threshold,
    rule_id=1,
    rule_type=SUM,
    game_id=7,
    state=0,
    saved=at(days=-1),
):
    return (
        edit_id,
        saved,
        rule_id,
        "lag",
        game_id,
        None,
        threshold,
        words,
        rule_type,
        state,
    )


def review(msg_id, seconds, tokens, game_id=7):
    return msg_id, at(seconds), game_id, None, "好", "\t".join(tokens)


def test_terms_match_up_to_four_consecutive_tokens(table, join_strategy):
    segmented_texts = random_texts(["a", "b", "好", "😀", "\t", "\t", "\t"], 300, 16)
    words = set(random_texts(["a", "b", "好", "😀"], 300, 5)) - {""}
    rule_set = rules.get_current_rules(
        table(
            "alarm_rules",
            [
                make_rule_edit(1, " ".join(words), 1),
                make_rule_edit(2, "a", 1, 2, game_id=8),
            ],
        )
    )
    reviews = table(
        "segmented_reviews",
        [review(msg_id, 0, [text]) for msg_id, text in enumerate(segmented_texts)],
    )
    ngrams = {
        (msg_id, "".join(tokens[start : start + length]))
        for msg_id, tokens in enumerate(text.split("\t") for text in segmented_texts)
        for start in range(len(tokens))
        for length in range(1, 5)
    }
    matches = rules.match_terms(reviews, rule_set).select("msg_id", "word")
    assert_same_rows(matches, [pair for pair in ngrams if pair[1] in words])


def test_load_rules_uses_latest_version_and_logs_invalid_rules(table, caplog):
    edits = [
        make_rule_edit(1, "old", 1, saved=at(days=5)),
        make_rule_edit(2, " x  y　z x ", 1),
        make_rule_edit(3, "x", 1, rule_id=2),
        make_rule_edit(4, "x", 0, rule_id=2, state=1),
        make_rule_edit(5, "x", 0, rule_id=3),
        make_rule_edit(6, None, 1, rule_id=4),
    ]
    assert_same_rows(
        rules.explode_rule_terms(load_rules(table("alarm_rules", edits))),
        [(7, 1, "x"), (7, 1, "y　z")],
    )
    assert caplog.messages == ["Ignoring faulty rules: 3 (bad_threshold), 4 (no_words)"]


def test_mean_score_includes_terms_with_zero_hits(table):
    edits = [
        make_rule_edit(1, "x y", 2, rule_type=MEAN),
        make_rule_edit(2, "x y", 2, rule_id=2),
        make_rule_edit(3, "x y", 2**31 - 1, 3, MEAN),
    ]
    rule_set = rules.get_current_rules(table("alarm_rules", edits))
    counts = rules.count_term_hits(
        table("segmented_reviews", [review(msg_id, 0, "xx") for msg_id in range(3)]),
        rule_set,
    )
    scores = rules.score_rules(counts, rule_set).select(
        "rule_id", "score", "fires", "words_freq"
    )
    assert_same_rows(
        scores,
        [
            (1, 1.5, False, "x:3 y:0"),
            (2, 3.0, True, "x:3 y:0"),
            (3, 1.5, False, "x:3 y:0"),
        ],
    )


def test_rule_edit_carries_over_only_matching_counters(table):
    stored_rows = [(7, 1, "x", 2), (7, 1, "y", 1), (7, 2, "y", 4)]
    counters = table(
        "game_id bigint, rule_id bigint, word string, hits bigint", stored_rows
    )
    rule_set = rules.get_current_rules(
        table(
            "alarm_rules",
            [
                make_rule_edit(1, "y z", 9),
                make_rule_edit(2, "y", 9, rule_id=2, game_id=8),
            ],
        )
    )
    expected = [(7, 1, "y", 1, True), (7, 1, "z", 0, False), (8, 2, "y", 0, False)]
    assert_same_rows(rules.carry_over_counters(counters, rule_set), expected)


def test_counters_reset_to_zero_when_alarm_fires(table):
    rule_set = rules.get_current_rules(
        table("alarm_rules", [make_rule_edit(1, "x", 3)])
    )
    seconds = [0, 2, 3, 5, 6, 8, 9, 12, 14]
    matches = rules.match_terms(
        table("segmented_reviews", [review(time, time, "x") for time in seconds]),
        rule_set,
    )
    fired_alarms = alarms.compute_threshold_alarms(matches, rule_set).select(
        "alarm_no", "batch_start", "total_hits", "message"
    )
    message = "[Alarm] 游戏报警: lag (rule_id: 1)"
    assert_same_rows(fired_alarms, [(1, at(3), 4, message), (2, at(9), 3, message)])
    evidence = alarms.link_evidence(matches, rule_set).select(
        "msg_id", "alarm_batch_start"
    )
    assert_same_rows(evidence, zip(seconds, [at(3)] * 4 + [at(9)] * 3 + [None] * 2))
    backtest = alarms.backtest_thresholds(
        matches, rule_set, timedelta(seconds=3), [1, 2, 4]
    )
    assert_same_rows(
        backtest,
        [
            (1, 1, 3, 2, at(3), at(9)),
            (1, 2, 6, 1, at(6), at(6)),
            (1, 4, 12, 0, None, None),
        ],
    )


def test_interval_spanning_micro_batches_fires_once(spark, table, tmp_path):
    rule_set = rules.get_current_rules(
        table("alarm_rules", [make_rule_edit(1, "x y", 2)])
    )
    batches = [
        [review(1, 0, "x"), review(2, 1, "x")],
        [review(3, 2, "xy"), review(4, 3, "y")],
        [review(5, -60, "x")],
    ]
    job = run_batches_with_restarts(
        lambda: ReviewAlarms(spark, str(tmp_path), lambda: rule_set, SpamPolicy),
        [table("segmented_reviews", rows) for rows in batches],
    )
    assert_same_rows(
        job.result().select("batch_start", "words_freq"),
        [(at(0), "x:3 y:1"), (at(3), "x:1 y:1")],
    )
    assert_same_rows(job.counters(), [(7, 1, word, 0, 2, at(3)) for word in "xy"])
    stored_alarms = spark.read.parquet(str(tmp_path / "alarms"))
    assert to_row_tuples(stored_alarms.select("batch_start", "words_freq")) == [
        (at(0), "x:3 y:1")
    ]
    assert to_row_tuples(job.open_alarms().select("batch_start")) == [(at(3),)]
    assert to_row_tuples(job.moved.read()) == [(5, at(-60), at(3))]


def test_future_dated_review_does_not_merge_or_duplicate_alarms(spark, table, tmp_path):
    rule_set = rules.get_current_rules(
        table("alarm_rules", [make_rule_edit(1, "x", 1)])
    )
    future_time = 30 * 86_400
    batches = [[future_time], [0, 3], [4, 6], [future_time + 1, future_time + 3]]
    job = run_batches_with_restarts(
        lambda: ReviewAlarms(spark, str(tmp_path), lambda: rule_set, SpamPolicy),
        [
            table("segmented_reviews", [review(time, time, "x") for time in times])
            for times in batches
        ],
    )
    expected = [
        (at(0), 1),
        (at(3), 2),
        (at(6), 1),
        (at(future_time), 1),
        (at(future_time + 3), 2),
    ]
    assert_same_rows(job.result().select("batch_start", "total_hits"), expected)


def test_alarm_upsert_preserves_flags_set_in_database(spark, table, tmp_path):
    rule_set = rules.get_current_rules(
        table("alarm_rules", [make_rule_edit(1, "x", 1)])
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#alarms"
    database = JdbcTable(spark, jdbc_url, "job", keys=ALARM_KEY, revise=ALARM_COUNTS)
    job = ReviewAlarms(spark, str(tmp_path), lambda: rule_set, SpamPolicy, database)
    job.process(table("segmented_reviews", [review(1, 0, "x")]), 0)
    JdbcTable(spark, jdbc_url, "person", keys=ALARM_KEY).write(
        job.result().withColumn("has_sent", F.lit(1)), 0
    )
    job.process(table("segmented_reviews", [review(2, 1, "x")]), 1)
    assert to_row_tuples(
        database.read().select("words_freq", "total_hits", "has_sent")
    ) == [("x:2", 2, 1)]


def test_load_rules_reports_every_invalid_rule(spark, table, tmp_path, caplog):
    load_rules(
        table(
            "alarm_rules",
            [make_rule_edit(rule_id, "", 1, rule_id=rule_id) for rule_id in range(150)],
        ),
        reports=str(tmp_path),
    )
    assert (
        caplog.text.count("(no_words)")
        == spark.read.parquet(str(tmp_path)).count()
        == 150
    )


def test_alarms_are_independent_of_arrow_batch_boundaries(spark, table):
    rule_set = rules.get_current_rules(
        table(
            "alarm_rules", [make_rule_edit(n, "x y z", n, rule_id=n) for n in (1, 4, 7)]
        )
    )
    matches = rules.match_terms(
        table(
            "segmented_reviews",
            [review(msg_id, 3 * msg_id, "xyz") for msg_id in range(6)],
        ),
        rule_set,
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = to_row_tuples(
            alarms.compute_threshold_alarms(matches, rule_set).select(
                "rule_id", "words_freq"
            )
        )
    assert_same_rows(
        actual,
        [(1, "x:1 y:1 z:1")] * 6 + [(4, "x:2 y:2 z:2")] * 3 + [(7, "x:3 y:3 z:3")] * 2,
    )


def test_alarms_match_reference_model_with_random_edits_across_batches(
    spark, table, tmp_path
):
    rng = random.Random(0)
    edits = [
        make_rule_edit(
            edit_id,
            " ".join(rng.sample("wxyz", rng.randint(0, 3))),
            rng.choice([0, 1, 2, 5, 40]),
            rule_id=rng.randrange(40),
            rule_type=rng.randrange(3),
            game_id=rng.choice([7, 7, 7, 8]),
            state=rng.choice([0, 0, 0, 1]),
            saved=at(rng.randrange(-3600, 23_400, 600)),
        )
        for edit_id in range(240)
    ]
    edits += [
        make_rule_edit(300, "x", 999, rule_id=50),
        make_rule_edit(301, "x", 2, rule_id=50, saved=at(8000)),
    ]
    times = sorted(
        rng.randrange(0, 21_600, 900) + rng.randrange(-4, 5) for _ in range(120)
    )
    reviews = [
        review(msg_id, time, rng.sample("wxyz", 2), rng.choice([7, 8]))
        for msg_id, time in enumerate(times)
    ]
    reviews = [row for row in reviews if not at(7000) < row[1] < at(12_000)]
    batch_bounds = [
        0,
        7,
        sum(row[1] <= at(7000) for row in reviews),
        60,
        60,
        len(reviews),
    ]
    rule_set = rules.build_rule_timeline(table("alarm_rules", edits))
    job = run_batches_with_restarts(
        lambda: ReviewAlarms(spark, str(tmp_path), lambda: rule_set, SpamPolicy),
        [
            table("segmented_reviews", reviews[start:end])
            for start, end in zip(batch_bounds, batch_bounds[1:])
        ],
    )
    tokenized_reviews = [
        (time, game_id, tokens.split("\t"))
        for _, time, game_id, _, _, tokens in reviews
    ]
    expected = models.simulate_alarms_with_reloads(
        table("alarm_rules", edits).toArrow().to_pylist(),
        tokenized_reviews,
        reviews[-1][1],
    )
    assert any(
        at(7000) < time < at(12_000) for _, time, *_ in expected
    ), "a lowered threshold fires without a review"
    assert_same_rows(
        job.result().select(
            "rule_id", "batch_start", "edit_id", "game_id", "words_freq"
        ),
        expected,
    )


def test_running_job_reloads_lowered_threshold(spark, table, tmp_path):
    input_dir = str(tmp_path / "in")
    edits = [make_rule_edit(1, "x y", 5)]
    clock = [0]
    rule_set = ReloadingDimension(
        lambda: load_rules(table("alarm_rules", edits)),
        rules.RULE_RELOAD_INTERVAL,
        lambda: clock[0],
    )
    job = ReviewAlarms(spark, str(tmp_path / "out"), rule_set, SpamPolicy)
    table("segmented_reviews", [review(1, 0, "xy"), review(2, 3, "x")]).coalesce(
        1
    ).write.parquet(input_dir)
    query = job.start(
        read_feed_stream(spark, input_dir, "segmented_reviews"),
        str(tmp_path / "checkpoint"),
    )
    try:
        query.processAllAvailable()
        edits.append(make_rule_edit(2, "x z", 2))
        clock[0] = 1800
        table("segmented_reviews", [review(3, 1800, "q")]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_tuples(
        job.result().select("batch_start", "edit_id", "words_freq")
    ) == [(at(1800), 2, "x:2 z:0")]


def test_retry_is_idempotent_after_counters_are_persisted(spark, table, tmp_path):
    class FakeDatabase:
        def __init__(self, reachable):
            self.reachable, self.rows = reachable, []

        def write(self, df, batch_id):
            if not self.reachable:
                raise ConnectionError("the database is down")
            self.rows += to_row_tuples(df.select("batch_start", "words_freq"))

    def run_job(database):
        job = ReviewAlarms(
            spark, str(tmp_path / "out"), lambda: rule_set, SpamPolicy, database
        )
        job.start(
            read_feed_stream(spark, input_dir, "segmented_reviews"),
            str(tmp_path / "checkpoint"),
            True,
        ).awaitTermination()
        return job

    input_dir = str(tmp_path / "in")
    rule_set = rules.get_current_rules(
        table("alarm_rules", [make_rule_edit(1, "x", 2)])
    )
    malformed_row = (9, at(), 7, None, None, "x")
    table(
        "segmented_reviews",
        [*[review(time, time, "x") for time in (0, 3, 6)], malformed_row],
    ).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="the database is down"):
        run_job(FakeDatabase(reachable=False))
    job = run_job(database := FakeDatabase(reachable=True))
    assert database.rows == [(at(3), "x:2")] and job.alarms.read().count() == 1
    assert to_row_tuples(job.counters()) == [(7, 1, "x", 1, 1, at(3))]
    assert to_row_tuples(
        job.quarantine.read().select("msg_id", "reason", "reject_date")
    ) == [(9, "malformed", at().date())]
