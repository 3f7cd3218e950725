"""End-to-end tests for the CLI commands. All names, numbers and log lines are synthetic."""

import os
import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.expectations import get_duckdb_tables
from tests.support import assert_same_rows, at, data_folder, to_row_tuples
from tidewatch.cli import JOBS, build_parser
from tidewatch.sources import kafka
from tidewatch.sources.jdbc import read_jdbc
from tidewatch.sources.tables import read_table, table_path

OLD_FILE_TIMES = (10**9, 10**9)
DIMENSIONS = {
    "games": "monitor_games",
    "game_entries": "monitor_games",
    "lexicon": "word_lists",
    "watch_words": "word_lists",
    "rules": "alarm_rules",
    "patterns": "spam_patterns",
}


@pytest.fixture
def command(spark):
    def run_command(*args, **kwargs):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in kwargs.items()
        ]
        options = build_parser().parse_args([*args, *flags])
        options.run(spark, options)

    return run_command


@pytest.fixture
def job(command, tmp_path):
    """Provide a function that runs a streaming command on all available input and returns its output directory."""

    def run_job(name, source, **kwargs):
        data_dir = data_folder("sf0.001")
        output_dir = tmp_path / name
        kwargs |= {
            option: table_path(data_dir, DIMENSIONS[option])
            for option in JOBS[name][2]
            if option in DIMENSIONS
        }
        command(
            name,
            "--available-now",
            input=source,
            output=output_dir,
            checkpoint=output_dir / "checkpoint",
            **kwargs,
        )
        return output_dir

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_every_job_starts_from_cli_options(job, tmp_path, name):
    (tmp_path / "in").mkdir()
    extra_options = {"verdicts": tmp_path / "in"} if name == "alarm-delivery" else {}
    assert (
        job(name, tmp_path / "in", **extra_options) / "checkpoint" / "metadata"
    ).exists()


def test_intake_to_alarm_pipeline_writes_to_database(spark, job, tmp_path):
    data_dir, jdbc_url = (
        data_folder("sf0.001"),
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#alarms",
    )
    read_table(spark, data_dir, "review_feed").write.json(str(tmp_path / "in"))
    intake_dir = job("review-intake", tmp_path / "in", format="json")
    job(
        "review-alarms",
        intake_dir / "messages",
        format="messages",
        alarm_database=jdbc_url,
    )
    expected = get_duckdb_tables(data_dir).table(
        "FROM review_monitoring_stream", "review_monitoring_stream"
    )
    assert len(expected) > 0
    assert_same_rows(
        read_jdbc(spark, jdbc_url).select(*expected.column_names), expected
    )
    published_count, rejected_count = (
        spark.read.parquet(str(intake_dir / name)).count()
        for name in ("messages", "rejected")
    )
    assert (
        published_count + rejected_count
        == read_table(spark, data_dir, "review_feed").count()
    )


def test_log_triage_processes_each_file_once(spark, job, tmp_path):
    input_dir, jdbc_url = (
        tmp_path / "in",
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#important",
    )
    input_dir.mkdir()
    (input_dir / "a.log").write_text(
        "[info]\tstart\tok\n\n[error]\tsave\tit's 坏\n", encoding="utf-8"
    )
    job("log-triage", input_dir, format="text", log_database=jdbc_url)
    (input_dir / "b.log").write_text("[warn]\tload\tslow")
    os.utime(input_dir / "b.log", OLD_FILE_TIMES)
    output_dir = job(
        "log-triage", input_dir, format="text", log_database=jdbc_url, max_per_batch=1
    )
    expected = [(3, "[error]", "save", "it's 坏"), (1, "[warn]", "load", "slow")]
    assert_same_rows(read_jdbc(spark, jdbc_url).drop("file_name"), expected)
    assert to_row_tuples(
        spark.read.parquet(str(output_dir / "rejected")).select("line_no", "reason")
    ) == [(2, "short")]


@pytest.mark.parametrize("backlog", [0, 3])
def test_folder_tail_skips_existing_files_and_ingests_new_files(
    spark, job, tmp_path, backlog
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for index in range(backlog):
        (input_dir / f"old-{index}.log").write_text("skipped\n")
    job("folder-tail", input_dir, format="text", max_per_batch=1)
    (input_dir / "a.log").write_text("one\n\none\n")
    os.utime(input_dir / "a.log", OLD_FILE_TIMES)
    job("folder-tail", input_dir, format="text")
    (input_dir / "b.log").write_text("two\n")
    ingested_lines = spark.read.parquet(
        str(job("folder-tail", input_dir, format="text") / "lines")
    )
    assert_same_rows(
        ingested_lines.select("line_no", "line"),
        [(1, "one"), (2, ""), (3, "one"), (1, "two")],
    )


def test_log_triage_accepts_messages_format(spark, table, job, tmp_path):
    table("review_feed", [(7, at(), "host", "[warn]\tload\tslow")]).write.parquet(
        str(tmp_path / "in")
    )
    important_logs = spark.read.parquet(
        str(job("log-triage", tmp_path / "in", format="messages") / "important")
    )
    assert to_row_tuples(important_logs.drop("batch_id")) == [
        ("host", 7, "[warn]", "load", "slow")
    ]


@pytest.mark.parametrize(
    "name", ["user-histories", "repeated-review-filter", "word-ranking"]
)
def test_jobs_requiring_structured_input_reject_text_format(job, tmp_path, name):
    with pytest.raises(ValueError, match="bare lines"):
        job(name, tmp_path, format="text")


def test_review_intake_accepts_harvested_messages(spark, table, command, job, tmp_path):
    game_id = read_table(spark, data_folder("sf0.001"), "monitor_games").first().game_id
    html = '<li class="text"><p>好&quot;</p><p>玩</li><li class="text wide"><p>no</li>'
    pages = [
        (1, at(), game_id, 1, html),
        (2, at(), None, 1, html),
        (3, at(), game_id, 2, None),
    ]
    table("review_pages", pages).write.parquet(str(tmp_path / "pages"))
    command(
        "review-harvest",
        input=tmp_path / "pages",
        output=tmp_path / "out",
        container="li",
        css_class="text",
    )
    rejected, games = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("rejected", "games")
    )
    assert_same_rows(
        rejected.select("page_id", "reason"), [(2, "no_game"), (3, "no_html")]
    )
    assert to_row_tuples(games) == [(game_id, 2)]
    intake_dir = job("review-intake", tmp_path / "out/messages", format="messages")
    assert spark.read.parquet(str(intake_dir / "messages")).count() == 2


def test_daily_word_counts_accumulate_in_database(spark, job, tmp_path):
    data_dir, jdbc_url = (
        data_folder("sf0.001"),
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#counts",
    )
    read_table(spark, data_dir, "comment_feed").repartition(2).write.parquet(
        str(tmp_path / "in")
    )
    job(
        "daily-word-frequency",
        tmp_path / "in",
        count_database=jdbc_url,
        max_per_batch=1,
    )
    expected = get_duckdb_tables(data_dir).table(
        "FROM daily_word_frequency_stream", "daily_word_frequency_stream"
    )
    assert_same_rows(read_jdbc(spark, jdbc_url), expected)


def test_topic_relay_reads_and_writes_through_kafka_connector(
    spark, job, tmp_path, monkeypatch
):
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"offset": 1}), {"offset": 1}

        def readBetweenOffsets(self, start, end):
            records = [
                (
                    None,
                    b'{"gameId":"007","review":"a"}',
                    0,
                    5,
                    datetime(2025, 1, 1),
                    None,
                )
            ]
            return iter(records[start["offset"] : end["offset"]])

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            for record in records:
                (tmp_path / f"published-{record.key}").write_text(record.value)
            return WriterCommitMessage()

    class StandIn(DataSource):
        """Fake Kafka connector that emits one record and saves the options and records it receives."""

        def schema(self):
            headers_type = "array<struct<key: string, value: binary>>"
            return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, headers {headers_type}"

        def simpleStreamReader(self, schema):
            reader_options = (
                "{subscribe} {startingOffsets} {maxOffsetsPerTrigger}".format_map(
                    self.options
                )
            )
            (tmp_path / "subscribed").write_text(reader_options)
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            (tmp_path / "target").write_text(self.options["topic"])
            return FakeKafkaWriter()

    spark.dataSource.register(StandIn)
    monkeypatch.setattr(kafka, "CONNECTOR", "StandIn")
    job(
        "topic-relay",
        "kafka://example.invalid/raw",
        topic="kafka://example.invalid/keyed",
        max_per_batch=15,
    )
    captured = [
        (tmp_path / name).read_text()
        for name in ("subscribed", "target", "published-7")
    ]
    assert captured == ["raw latest 15", "keyed", '{"gameId":"007","review":"a"}']


def test_word_count_reads_text_files(spark, command, tmp_path, caplog):
    (tmp_path / "lines.txt").write_text("a b\na\n")
    with caplog.at_level("INFO", "tidewatch"):
        command("word-count", input=tmp_path / "lines.txt", output=tmp_path / "out")
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [("a", 2), ("b", 1)])
    assert "2 lines" in caplog.text


def test_profile_report_joins_address_and_phone_files(spark, command, tmp_path):
    (tmp_path / "addresses").write_text("ann hill#01\nbob dale#01\ncid\n")
    (tmp_path / "phones").write_text("ann 007\n")
    command(
        "profile-report",
        addresses=tmp_path / "addresses",
        phones=tmp_path / "phones",
        output=tmp_path / "out",
    )
    html = "<h2>姓名：ann</h2><p>地址：hill#01</p><p>电话：007</p>"
    assert to_row_tuples(spark.read.text(str(tmp_path / "out/html"))) == [(html,)]
    assert to_row_tuples(spark.read.parquet(str(tmp_path / "out/postcodes"))) == [
        ("01", 2)
    ]
    rejected = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert to_row_tuples(rejected.drop("line_id")) == [("cid", "address_file", "short")]


def test_query_command_prints_named_query_result(command, capsys):
    command("query", "earliest_events", data=data_folder("sf0.001"))
    assert "event_ms" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("postcode_counts", r"\d+ address lines have no postcode"),
        ("learned_segmentation", r"gaps cut rightly: 0\.\d+"),
        ("learned_spam_scores", "area under the ROC curve"),
    ],
)
def test_queries_log_their_reports(command, caplog, name, report):
    with caplog.at_level("INFO", "tidewatch"):
        command("query", name, data=data_folder("sf0.001"))
    assert re.search(report, caplog.text)
