"""Tests for readers and sinks. JDBC tests use an in-memory Derby database embedded in the driver JVM."""

import json
import uuid
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, to_row_tuples
from tidewatch.operators.aggregates import sum_by_key
from tidewatch.sources import exports, folders, kafka
from tidewatch.sources.buckets import BucketedTable
from tidewatch.sources.clients import make_folder_writer, write_in_chunks
from tidewatch.sources.feeds import read_feed_stream, map_message_columns
from tidewatch.sources.jdbc import JdbcTable
from tidewatch.sources.tables import read_dimension

COUNTS_SCHEMA = "word string, total bigint"


def add_up(rows):
    return sum_by_key(rows, ["word"], "total")


def entries(directory: Path) -> list[str]:
    return sorted(entry.name for entry in directory.iterdir() if entry.is_dir())


@pytest.fixture
def database():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_append_table_write_is_atomic_and_idempotent(spark, table, tmp_path):
    sink = folders.AppendTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    assert to_row_tuples(sink.read()) == []
    failing_df = spark.range(8).select(
        F.lit("a").alias("word"), (1 / (F.col("id") - 7)).cast("bigint").alias("total")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sink.write(failing_df, 0)
    assert to_row_tuples(sink.read()) == []
    for batch_id in (0, 0, 1):
        sink.write(table(COUNTS_SCHEMA, [("a", batch_id)]), batch_id)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")), [("a", 0, 0), ("a", 1, 1)]
    )


def test_keyed_table_compacts_directories_and_deletes_only_those_it_wrote(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "RETAINED_BATCHES", 0)
    folders.KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up).upsert(
        table(COUNTS_SCHEMA, [("a", 1), ("b", 1)]), 0
    )
    sink = folders.KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fan_in=2)
    for batch_id in (1, 1, 3, 4, 0, 5, 6):
        sink.upsert(table(COUNTS_SCHEMA, [("a", 1)]), batch_id)
    assert sorted(path.name for path in tmp_path.glob("batches=*")) == [
        "batches=0-3",
        "batches=4-5",
        "batches=6-6",
    ]
    assert entries(tmp_path / "_superseded") == ["batches=0-0"]
    assert_same_rows(sink.read(), [("a", 6), ("b", 1)])
    sink.upsert(table(COUNTS_SCHEMA, []), 8, keep=F.col("total") > 1, compact=True)
    assert_same_rows(sink.read(), [("a", 6)])
    assert_same_rows(sink.read(before=8), [("a", 6), ("b", 1)])


def test_bucketed_table_fully_rewrites_only_affected_buckets(spark, table, tmp_path):
    sink = BucketedTable(spark, str(tmp_path), COUNTS_SCHEMA, "word", add_up, buckets=4)
    unchanged_rows = [(f"idle{i}", 1) for i in range(20)]
    sink.upsert(table(COUNTS_SCHEMA, [*unchanged_rows, ("busy", 1)]), 0)
    for batch_id in (57, 59, 61, 61, 63):
        sink.upsert(table(COUNTS_SCHEMA, [("busy", 1)]), batch_id)
    assert_same_rows(sink.read(), [*unchanged_rows, ("busy", 5)])
    stored_df = spark.read.parquet(str(tmp_path))
    bucket_by_word = dict(
        to_row_tuples(stored_df.filter("batch_id = 0").select("word", "bucket"))
    )
    rewritten_words = [
        word
        for word, bucket in bucket_by_word.items()
        if bucket == bucket_by_word["busy"]
    ]
    expected = [
        (batch_id, word) for batch_id in (57, 59, 61, 63) for word in rewritten_words
    ]
    assert_same_rows(
        stored_df.filter("batch_id > 0").select("batch_id", "word"), expected
    )
    sink.upsert(table(COUNTS_SCHEMA, [("busy", 1)]), 64, keep=F.col("total") > 1)
    assert_same_rows(
        sink.read(),
        [
            *(row for row in unchanged_rows if row[0] not in rewritten_words),
            ("busy", 6),
        ],
    )


def test_bucketed_table_keeps_all_rows_during_retention_cleanup(
    spark, table, tmp_path, monkeypatch
):
    def open_table(num_buckets=2):
        return BucketedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, "word", add_up, num_buckets
        )

    monkeypatch.setattr(folders, "RETAINED_BATCHES", 0)
    assert to_row_tuples(open_table().read()) == []
    increments_df = table(COUNTS_SCHEMA, [(word, 1) for word in [*"abcdefg", None]])
    open_table().upsert(increments_df, 0)
    sink = open_table()
    for batch_id in range(1, 7):
        sink.upsert(increments_df, batch_id)
        assert_same_rows(
            open_table().read(), increments_df.withColumn("total", F.lit(batch_id + 1))
        )
    assert entries(tmp_path / "_superseded") == ["batch_id=0"]
    assert sorted(path.name for path in tmp_path.glob("batch_id=*")) == [
        "batch_id=5",
        "batch_id=6",
    ]
    assert to_row_tuples(sink.read(keys=table("word string", [("a",), ("z",)]))) == [
        ("a", 7)
    ]
    with pytest.raises(ValueError, match="not written with 3 buckets"):
        open_table(3)


def test_partitioned_table_rewrites_only_affected_partitions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "RETAINED_BATCHES", 0)
    sink = folders.PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "word", add_up)
    for batch_id, rows in [
        (0, [("01", 2), ("02", 2)]),
        (1, [("02", 3)]),
        (2, [("02", 1)]),
        (3, []),
        (1, [("02", 3)]),
    ]:
        sink.write(table(COUNTS_SCHEMA, rows), batch_id)
    assert_same_rows(sink.read(), [("01", 2), ("02", 6)])
    assert entries(tmp_path) == ["batch_id=0", "batch_id=2", "batch_id=3"]
    assert entries(tmp_path / "batch_id=2") == ["word=02"]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [("it's\\好", 2), ("it's\\好", 3), ("b", 1), ("c", 1)]),
        ({"keys": ["word"]}, [("it's\\好", 3), ("b", 1), ("c", 1)]),
        ({"keys": ["word"], "add": "total"}, [("it's\\好", 5), ("b", 1), ("c", 1)]),
    ],
    ids=["append", "replace", "add"],
)
def test_jdbc_table_write_is_idempotent(spark, table, database, options, expected):
    sink = JdbcTable(spark, f"{database}#counts", "job", **options)
    sink.write(table(COUNTS_SCHEMA, [("it's\\好", 2), ("b", 1)]), 0)
    for _ in range(2):
        sink.write(table(COUNTS_SCHEMA, [("it's\\好", 3), ("c", 1)]), 1)
    assert_same_rows(sink.read(), expected)


def test_failed_transaction_rolls_back_and_can_be_retried(spark, table, database):
    sink = JdbcTable(spark, f"{database}#counts", "job", keys=["word"], add="total")
    sink.write(table(COUNTS_SCHEMA, [("a", 1), ("b", 2**63 - 1)]), 0)
    with pytest.raises(Exception, match="outside the range"):
        sink.write(table(COUNTS_SCHEMA, [("a", 1), ("b", 1)]), 1)
    sink.write(table(COUNTS_SCHEMA, [("a", 1)]), 1)
    assert_same_rows(sink.read(), [("a", 2), ("b", 2**63 - 1)])


def test_read_dimension_accepts_table_or_query_and_validates_schema(
    spark, table, database, tmp_path
):
    schema = "ENTRY_ID int, GAME_ID int, GAME_NAME string, ADDED_AT timestamp"
    games_df = table(schema, [(1, 7, "a", at()), (2, 8, None, at())])
    games_df.write.jdbc(database, "games")
    assert_same_rows(
        read_dimension(spark, f"{database}#games", "monitor_games"), games_df
    )
    filtered_df = read_dimension(
        spark, f"{database}#select * from games where game_id = 7", "monitor_games"
    )
    assert to_row_tuples(filtered_df) == [(1, 7, "a", at())]
    with pytest.raises(ValueError, match="game_id must be bigint but is missing"):
        read_dimension(spark, f"{database}#select entry_id from games", "monitor_games")
    games_df.withColumn("GAME_ID", F.lit("7")).write.parquet(str(tmp_path / "games"))
    with pytest.raises(ValueError, match="game_id must be bigint but is string"):
        read_dimension(spark, str(tmp_path / "games"), "monitor_games")


def test_kafka_source_options():
    assert kafka.build_source_options(
        "kafka://a:9092,b:9092/reviews", max_per_batch=15
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "includeHeaders": "true",
        "subscribe": "reviews",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "15",
    }
    options = kafka.build_source_options(
        "kafka://a:9092/lines",
        {2: kafka.LATEST_OFFSET, 0: 17, 1: kafka.EARLIEST_OFFSET},
    )
    assert json.loads(options["assign"]) == {"lines": [0, 1, 2]}
    assert json.loads(options["startingOffsets"]) == {
        "lines": {"0": 17, "1": -2, "2": -1}
    }
    with pytest.raises(ValueError, match="topic location"):
        kafka.build_source_options("kafka://a:9092")


def test_kafka_message_id_is_preserved_or_derived_from_partition_and_offset(table):
    sent_df = kafka.to_kafka_records(
        table(
            "review_feed",
            [(5, at(), "7", '{"gameId":7,"review":"好","reviewSeg":"好"}')],
        )
    )
    metadata_cols = {
        "timestamp": F.lit(at()),
        "partition": F.lit(1),
        "offset": F.lit(2**40),
    }
    received_df = kafka.from_kafka_records(sent_df.withColumns(metadata_cols))
    assert to_row_tuples(map_message_columns(received_df, "segmented_reviews")) == [
        (5, at(), 7, None, "好", "好")
    ]
    no_headers_df = kafka.from_kafka_records(
        sent_df.withColumns(
            metadata_cols | {"headers": F.when(F.lit(False), F.col("headers"))}
        )
    )
    assert to_row_tuples(
        map_message_columns(no_headers_df, "text_lines").drop("line")
    ) == [(2**48 + 2**40, at(), 1, 2**40)]


def test_socket_stream_has_timestamp_and_line_columns(spark):
    stream_df = read_feed_stream(spark, "socket://example.invalid:9999", "text_lines")
    assert stream_df.isStreaming and stream_df.dtypes == [
        ("arrived_at", "timestamp"),
        ("line", "string"),
    ]


def test_quarantine_appends_only_new_records(table, tmp_path):
    rows = [(1, at(), "no_han"), (2, at(days=1), None), (3, at(days=1), "pattern")]
    for batch in (rows[:1], rows, rows):
        rejected_df = exports.rejected(
            table("msg_id bigint, arrived_at timestamp, reason string", batch)
        )
        stored_df = exports.quarantine(rejected_df, str(tmp_path / "quarantine"))
    assert_same_rows(
        stored_df.select("msg_id", "reason"), [(1, "no_han"), (3, "pattern")]
    )
    assert entries(tmp_path / "quarantine") == [
        "reject_date=2025-01-01",
        "reject_date=2025-01-02",
    ]


def fail_first_attempt(rows):
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return rows.mapInArrow(yield_then_fail, rows.schema)


def test_audit_metrics_count_retried_task_once(spark, tmp_path):
    df = fail_first_attempt(
        spark.range(0, 100, numPartitions=2).select(
            (2**63 - 1 - F.col("id")).alias("item")
        )
    )
    metrics_df = exports.write_audited(
        df, F.col("item") % 2 == 1, "item", str(tmp_path / "out"), "item"
    )
    assert to_row_tuples(metrics_df) == [
        (100, 50, 50, Decimal(sum(range(2**63 - 99, 2**63, 2))))
    ]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50


def test_chunked_write_fills_chunks_and_is_idempotent_on_retry(spark, tmp_path):
    df = fail_first_attempt(spark.range(0, 25_000, numPartitions=2))
    assert write_in_chunks(df, make_folder_writer(str(tmp_path))) == 25_000
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored_df.select("id"), spark.range(25_000))
    expected = [
        (f"writer-0000{part}", chunk_no, 64 if chunk_no < 196 else 20)
        for part in range(2)
        for chunk_no in range(1, 197)
    ]
    assert_same_rows(stored_df.groupBy("writer_id", "chunk_no").count(), expected)


def test_writer_error_closes_writer_and_fails_job(spark, tmp_path):
    @contextmanager
    def open_writer(partition_no):
        try:
            yield lambda chunk: 1 / 0
        finally:
            (tmp_path / f"closed-{partition_no}").touch()

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        write_in_chunks(spark.range(0, 5, numPartitions=1), open_writer)
    assert (tmp_path / "closed-0").exists()
