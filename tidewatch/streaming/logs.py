"""Streaming jobs that tail and triage log files arriving in a folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.logs import filter_by_level, parse_logs
from tidewatch.operators.ranking import running_sum
from tidewatch.sources.exports import rejected
from tidewatch.sources.folders import AppendTable
from tidewatch.sources.tables import SCHEMAS
from tidewatch.streaming.job import PREVIEW_ROWS, Sink, StreamJob, cached


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file if missing, even when a file is split across tasks."""
    if "line_no" in lines.columns:
        return lines
    with_read_order = lines.withColumn("read_order", F.monotonically_increasing_id())
    numbered = running_sum(
        with_read_order,
        "line_no",
        F.lit(1),
        ["file_name"],
        ["block_start", "read_order"],
    )
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))


class FolderTail(StreamJob):
    """Append all lines from files that arrive after the job subscribes to the ``lines`` table."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.lines = AppendTable(
            spark, self.output / "lines", "file_name string, line_no int, line string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.write(_with_line_numbers(batch), batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


class LogTriage(StreamJob):
    """Append the warnings and errors of a log stream to ``important``, and to a ``database`` if given."""

    interval = timedelta(seconds=2)

    def __init__(self, spark: SparkSession, output: str, database: Sink | None = None):
        super().__init__(spark, output)
        schema = "file_name string, line_no int, log_level string, method string, content string"
        self.important = AppendTable(spark, self.output / "important", schema)
        self.rejected = self.reject_table(SCHEMAS["log_lines"])
        self._database = database

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_logs(_with_line_numbers(batch))) as parsed_logs:
            self.rejected.write(rejected(parsed_logs), batch_id)
            self.important.write(filter_by_level(parsed_logs), batch_id)
        important_logs = self.important.read(batch_id)
        if self._database:
            self._database.write(important_logs, batch_id)
        important_logs.show(PREVIEW_ROWS)

    def result(self) -> DataFrame:
        return self.important.read()
