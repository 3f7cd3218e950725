"""Tests for streaming jobs with restarts, replayed batches, late data and intervals that span micro-batches."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    data_folder,
    run_batches_with_restarts,
    to_row_tuples,
)
from tidewatch.operators.comments import detect_spikes, watch_words
from tidewatch.operators.offsets import read_from_offsets, seek
from tidewatch.operators.reviews import build_game_timeline
from tidewatch.operators.segmentation import Lexicon
from tidewatch.operators.words import count_words_per_interval
from tidewatch.sources.feeds import read_feed_stream
from tidewatch.sources.tables import SCHEMAS, read_table
from tidewatch.streaming import lines
from tidewatch.streaming.comments import DailyWordFrequency, WatchWordTotals
from tidewatch.streaming.job import ReloadingDimension
from tidewatch.streaming.profiles import ProfileJoin, ProfileUpsert
from tidewatch.streaming.replay import (
    assign_loads_after_delay,
    assign_loads_by_arrival,
    replay,
)
from tidewatch.streaming.reviews import (
    GameNameEnrichment,
    ReviewDeduplication,
    TopicRelay,
)
from tidewatch.streaming.topics import OffsetRanges, WordRanking


@pytest.fixture
def run(spark, table, tmp_path):
    """Return a helper that runs a text-line job on batches of ``(seconds, partition, offset, line)``."""

    def run_line_job(job_factory, *batches):
        batch_dfs = [
            table("text_lines", [(0, at(seconds), *rest) for seconds, *rest in batch])
            for batch in batches
        ]
        return run_batches_with_restarts(
            lambda: job_factory(spark, str(tmp_path)), batch_dfs
        )

    return run_line_job


def payload(game_id, review):
    return json.dumps({"gameId": game_id, "review": review})


def test_dimension_reloads_once_per_interval():
    clock = iter([10, 299, 300, 301, 900])
    values = iter("abc")
    dimension = ReloadingDimension(
        lambda: next(values), timedelta(minutes=5), lambda: next(clock)
    )
    assert [dimension() for _ in range(5)] == list("aabbc")


def test_late_lines_are_counted_in_their_original_interval(run, capsys):
    job = run(
        lines.LiveWordCount,
        [(0, 0, 0, "a  a"), (1, 0, 1, "a")],
        [(0.9, 0, 2, "a"), (2, 0, 3, None)],
    )
    assert_same_rows(job.result(), [(at(0), "a", 3), (at(0), "", 1), (at(1), "a", 1)])
    assert "occurrences" in capsys.readouterr().out


def test_text_and_typed_counts_match_and_are_partitioned_by_interval(run, tmp_path):
    job = run(
        lines.SavedWordCount,
        [(0, 0, 0, "a b a"), (3, 0, 1, "a")],
        [(6, 0, 2, ""), (1, 0, 3, "a")],
    )
    expected = [(at(0), "(a,3)"), (at(0), "(b,1)"), (at(3), "(a,1)"), (at(6), "(,1)")]
    assert_same_rows(job.result().select("batch_start", "saved_line"), expected)
    assert_same_rows(
        job.text.read().select(F.timestamp_millis("start_ms"), "value"), expected
    )
    assert (
        len(list(tmp_path.glob("text/start_ms=*/*")))
        == len(list(tmp_path.glob("typed/start_ms=*/*")))
        == 3
    )


def test_saved_counts_are_independent_of_batch_boundaries(spark):
    lines_df = read_table(spark, data_folder("sf0.001"), "text_lines")
    dense_df = lines_df.withColumn(
        "arrived_at", F.timestamp_millis(F.pmod(F.unix_millis("arrived_at"), 10_000))
    )
    job = replay(
        assign_loads_by_arrival(dense_df, at_least=7),
        lambda output: lines.SavedWordCount(spark, output),
    )
    counts = count_words_per_interval(dense_df, job.interval)
    assert_same_rows(job.result().drop("saved_line"), counts)
    expected = to_row_tuples(
        counts.withColumn("batch_start", F.unix_millis("batch_start"))
    )
    assert_same_rows(
        spark.read.parquet(job.output / "typed").select(
            "start_ms", "word", "occurrences"
        ),
        expected,
    )
    saved_df = spark.read.text(job.output / "text").select("start_ms", "value")
    assert_same_rows(
        saved_df, [(start, f"({word},{count})") for start, word, count in expected]
    )


def test_late_lines_for_closed_windows_are_rejected(spark, table):
    rows = [
        (at(5), "a", 0),
        (at(70), "b", 0),
        (at(6), "a", 1),
        (at(25), "c", 1),
        (at(35), "d", 1),
        (at(200), "e", 1),
    ]
    input_df = table("arrived_at timestamp, line string, load int", rows)
    job = replay(
        input_df,
        lambda output: lines.SlidingLineCounts(spark, output, timedelta(seconds=40)),
    )
    late_rows = [
        (at(6), "a", at(10), "late"),
        (at(6), "a", at(20), "late"),
        (at(25), "c", at(30), "late"),
    ]
    assert_same_rows(job.rejected.read(), late_rows)
    totals = job.result().groupBy("line").sum("occurrences")
    assert_same_rows(totals, [("a", 2), ("b", 2), ("c", 1), ("d", 2)])


def test_line_is_counted_in_two_sliding_windows(run):
    job = run(
        lines.SlidingLineCounts,
        [(20, 0, 0, "a b")],
        [(19, 0, 1, "a b"), (20, 0, 2, None)],
    )
    assert_same_rows(
        job.result(),
        [
            (at(0), at(20), 1, "a b"),
            (at(10), at(30), 2, "a b"),
            (at(20), at(40), 1, "a b"),
        ],
    )


def test_cell_stores_latest_interval_count_not_running_total(run, tmp_path):
    batches = (
        [(0, 0, 0, "a a a b"), (2, 0, 1, "a")],
        [(9, 0, 2, " ")],
        [(3, 0, 3, "a"), (1, 0, 4, "a")],
    )
    job = run(lines.LatestWordCounts, *batches)
    start_ms = int(at().timestamp() * 1000)
    assert_same_rows(
        job.result().drop("family", "qualifier"),
        [("a", start_ms + 2000, 2), ("b", start_ms, 1)],
    )
    assert len(list(tmp_path.glob("cells/*"))) == 2


def test_frequent_words_are_found_with_bounded_state(run):
    texts = [
        "hot " * 40
        + "warm " * 12
        + " ".join(f"rare{batch}-{word}" for word in range(60))
        for batch in range(3)
    ]
    job = run(
        lambda spark, output: lines.FrequentWords(spark, output, share=0.1, error=0.05),
        *[[(0, 0, 0, text)] for text in texts],
    )
    exact_counts = Counter(" ".join(texts).split())
    estimates = dict(to_row_tuples(job.result()))
    assert estimates.keys() == {"hot", "warm"} and job.summary.read().count() <= 21
    assert all(
        0 < exact_counts[word] - estimate <= 0.05 * exact_counts.total()
        for word, estimate in estimates.items()
    )


def test_ranking_skips_consumed_offsets_and_updates_open_intervals(run):
    first_batch = [(0, 0, 5, "b b a"), (3, 0, 6, "c")]
    job = run(WordRanking, first_batch, [], [*first_batch, (1, 1, 2**40, "a a B")])
    assert_same_rows(
        job.result(),
        [
            (at(0), "a", 3, 1),
            (at(0), "b", 2, 2),
            (at(0), "B", 1, 3),
            (at(3), "c", 1, 1),
        ],
    )
    assert_same_rows(job.offsets.read(), [(0, 7), (1, 2**40 + 1)])


def test_offset_ranges_are_contiguous_across_micro_batches(run):
    batches = (
        [(0, 0, 4, ""), (6, 0, 7, ""), (0, 1, 1, "")],
        [(7, 0, 9, ""), (9, 0, 8, None)],
        [(3, 1, 5, "")],
    )
    expected = [(at(0), 0, 0, 5, 1), (at(6), 0, 5, 10, 2), (at(9), 0, 10, 10, 1)]
    expected += [(at(0), 1, 0, 2, 1), (at(3), 1, 2, 6, 1)]
    assert_same_rows(run(OffsetRanges, *batches).result(), expected)


def test_partitions_start_from_stored_earliest_or_latest_offset(table):
    topic = table("partition_no int, msg_offset bigint", product(range(4), (3, 8)))
    stored_offsets = table(
        "partition_no int, next_offset bigint", [(0, 4), (1, 4), (2, 4)]
    )
    unread_df = read_from_offsets(
        topic, seek(stored_offsets, topic, to_beginning=[1], to_end=[2])
    )
    assert_same_rows(unread_df, [(0, 8, 4), (1, 3, 0), (1, 8, 0), (3, 3, 0), (3, 8, 0)])


def test_totals_and_updates_resume_after_restart(spark, table):
    rows = [
        (2, at(0), "a", 0),
        (1, at(0), "a", 0),
        (3, at(1), "b", 0),
        (4, at(1), None, 0),
        (0, at(2), "a", 1),
    ]
    input_df = table(
        "line_id bigint, arrived_at timestamp, line string, load int", rows
    )
    totals_job = replay(input_df, lambda output: lines.RunningLineTotals(spark, output))
    assert_same_rows(totals_job.totals.read(before=1), [("a", 2), ("b", 1)])
    assert_same_rows(totals_job.result(), [("a", 3), ("b", 1)])
    updates_job = replay(
        input_df, lambda output: lines.RunningLineUpdates(spark, output)
    )
    assert_same_rows(
        updates_job.result(), [(1, "a", 1), (2, "a", 2), (3, "b", 1), (0, "a", 3)]
    )


def test_state_counts_batch_exactly_once_after_failure_before_commit(spark, tmp_path):
    class FailingJob(lines.RunningLineUpdates):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise ConnectionError("the job dies here")

    def run_job(job_type):
        job = job_type(spark, str(tmp_path / "out"))
        stream = read_feed_stream(
            spark, str(tmp_path / "in"), "text_lines", form="text"
        )
        job.start(
            stream, str(tmp_path / "checkpoint"), available_now=True
        ).awaitTermination()
        return job

    (tmp_path / "in").mkdir()
    (tmp_path / "in/first.txt").write_text("a\na\n")
    with pytest.raises(StreamingQueryException, match="the job dies here"):
        run_job(FailingJob)
    (tmp_path / "in/second.txt").write_text("a\n")
    assert_same_rows(
        run_job(lines.RunningLineUpdates).result().drop("line_id"),
        [("a", 1), ("a", 2), ("a", 3)],
    )


def test_review_deduplication_keeps_first_occurrence(spark, table):
    rows = [
        (1, at(5), None, payload("7", "好"), 0),
        (2, at(4), None, '{"review":"好","gameId":"007"}', 0),
        (3, at(0), None, payload("7", "好"), 1),
        (2, at(4), None, payload("7", "好"), 1),
        *[(4, at(9), None, payload("8", "好"), 1)] * 2,
        (5, at(9), None, payload("7", "好 "), 1),
    ]
    job = replay(
        table(f"{SCHEMAS['review_feed']}, load int", rows),
        lambda output: ReviewDeduplication(spark, output),
    )
    assert_same_rows(job.result().select("msg_id"), [(2,), (4,), (5,)])


def test_relay_skips_backlog_and_publishes_in_order_within_rate_limit(spark, table):
    class FakeTopic:
        def __init__(self):
            self.portions = []

        def write(self, df, batch_id):
            self.portions.append(to_row_tuples(df.select("msg_key", "msg_id")))

    class FastRelay(TopicRelay):
        interval = timedelta(milliseconds=1)

    msg_ids = random.Random(0).sample(range(40), 40)
    feed = table(
        "review_feed", [(i, at(i), None, payload(str(i % 3), "好")) for i in msg_ids]
    )
    topic = FakeTopic()
    replay(
        assign_loads_after_delay(feed, timedelta(seconds=9)),
        lambda output: FastRelay(spark, output, topic, rate=8),
    )
    assert [len(chunk) for chunk in topic.portions] == [8, 7, 8, 7]
    for game_id in range(3):
        published = [
            msg_id
            for chunk in topic.portions
            for msg_key, msg_id in chunk
            if msg_key == str(game_id)
        ]
        assert published == [
            msg_id for msg_id in range(10, 40) if msg_id % 3 == game_id
        ]


def test_stateful_job_skips_backlog_on_subscribe(spark, table):
    input_df = table(
        "line_id bigint, arrived_at timestamp, line string",
        [(i, at(i), "a") for i in range(3)],
    )
    job = replay(
        assign_loads_after_delay(input_df, timedelta(0)),
        lambda output: lines.RunningLineTotals(spark, output),
    )
    assert to_row_tuples(job.result()) == [("a", 2)]


def test_detects_spike_for_doubled_count_but_not_steady_count(table):
    days = [at(days=day).date() for day in (0, 1, 2, 6, 20)]
    series = {
        "steady": [5, 5, 5, 5, 5],
        "doubling": [4, 4, 4, 8, 99],
        "rare": [1, 1, 1, 2, 1],
    }
    rows = [
        (word, day, count)
        for word, counts in series.items()
        for day, count in zip(days, counts)
    ]
    counts = table("word string, count_date date, comments bigint", rows)
    assert to_row_tuples(detect_spikes(counts, counts.select("count_date"))) == [
        ("doubling", days[3], 8, 4.0)
    ]


def test_review_enrichment_uses_game_list_as_of_arrival_hour(spark, table, tmp_path):
    entries = [
        (1, 7, "first", at(hours=1)),
        (3, 7, None, at(1, hours=1)),
        (2, 7, "overtaken", at(hours=3)),
    ]
    timeline = build_game_timeline(table("monitor_games", entries))
    feed = table(
        "review_feed",
        [(hour, at(3599, hours=hour), None, payload("7", "a")) for hour in range(4)],
    )
    job = run_batches_with_restarts(
        lambda: GameNameEnrichment(spark, str(tmp_path), lambda: timeline), [feed]
    )
    assert_same_rows(
        job.result(), [(1, 7, 1, "first"), (2, 7, 3, None), (3, 7, 3, None)]
    )


def test_watch_words_are_counted_once_per_comment_after_reload(spark, table, tmp_path):
    entries = [
        ("x", "watch", None, at(days=99)),
        ("x", "watch", None, None),
        ("y", "watch", None, at(1)),
    ]
    lexicon = Lexicon.from_word_lists(table("word_lists", entries))
    words = watch_words(table("word_lists", entries))
    batch_rows = [(at(299), "x x y"), (at(300), "y xy")], [
        (at(301), "x"),
        (at(days=31), "x"),
    ]
    batches = [table("arrived_at timestamp, body string", rows) for rows in batch_rows]
    daily_job = run_batches_with_restarts(
        lambda: DailyWordFrequency(
            spark, str(tmp_path / "daily"), lexicon, lambda: words
        ),
        batches,
    )
    assert_same_rows(
        daily_job.result().drop("count_date"),
        [("x", "202501", 2), ("y", "202501", 2), ("x", "202502", 1)],
    )
    totals_job = run_batches_with_restarts(
        lambda: WatchWordTotals(
            spark, str(tmp_path / "totals"), lexicon, lambda: words
        ),
        batches,
    )
    assert_same_rows(totals_job.result(), [("x", 3, at(299)), ("y", 1, at(300))])


def test_profiles_join_within_interval_and_upsert_across_intervals(
    spark, table, tmp_path
):
    # Names, addresses and phone numbers are synthetic test data.
    first = [
        (1, 0, "ann\thill\t0"),
        (2, 1, "ann\t1\t1"),
        (3, 1, "bob\tdale\t0"),
        (4, 1, "broken"),
    ]
    second = [(5, 0.5, "ann\t2\t1"), (6, 2, "bob\t\t1")]
    batches = [
        table(
            "profile_lines",
            [(key, at(time), "topic", line) for key, time, line in rows],
        )
        for rows in (first, second)
    ]
    join_job = run_batches_with_restarts(
        lambda: ProfileJoin(spark, str(tmp_path / "join")), batches
    )
    assert_same_rows(
        join_job.result().select("profile"),
        [(f"姓名：ann, 地址：hill, 电话：{phone}",) for phone in "12"],
    )
    assert to_row_tuples(join_job.rejected.read().select("line", "reason")) == [
        ("broken", "short")
    ]
    upsert_job = run_batches_with_restarts(
        lambda: ProfileUpsert(spark, str(tmp_path / "upsert")), batches
    )
    assert_same_rows(
        upsert_job.result(), [("ann", "hill", "1", at(1)), ("bob", "dale", "", at(2))]
    )


def test_reusing_output_with_different_checkpoint_raises(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = read_feed_stream(spark, str(tmp_path / "in"), "text_lines")
    job = lines.LiveWordCount(spark, str(tmp_path / "out"))
    job.start(stream, str(tmp_path / "first"), available_now=True).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        job.start(stream, str(tmp_path / "second"), available_now=True)
