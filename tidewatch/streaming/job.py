"""Shared streaming job infrastructure: query startup and recovery, sinks, and dimension reloading."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Generic, Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.times import to_micros
from tidewatch.session import overridden
from tidewatch.sources.filesystem import Folder
from tidewatch.sources.folders import AppendTable

PREVIEW_ROWS = 10

# Default streaming settings, applied only where the session does not set them.
STREAM_SETTINGS = {
    # Keep keyed state on disk rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike the default INT96, this encoding has min/max statistics that let reads skip old intervals.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

T = TypeVar("T")


class Sink(Protocol):
    """An idempotent sink (folder, database table or topic) that skips batches it has already written."""

    def write(self, rows: DataFrame, batch_id: int) -> None: ...


class ReloadingDimension(Generic[T]):
    """A cached dimension that is reloaded once per interval of length ``every``, without a restart."""

    def __init__(
        self,
        loader: Callable[[], T],
        every: timedelta,
        clock: Callable[[], float] = time.time,
    ):
        self._load = loader
        self._seconds = every.total_seconds()
        self._clock = clock
        self._loaded: tuple[float, T] | None = None

    def __call__(self) -> T:
        interval_index = self._clock() // self._seconds
        if self._loaded is None or self._loaded[0] != interval_index:
            self._loaded = interval_index, self._load()
        return self._loaded[1]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for reuse. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Base class for a streaming query that stores its tables under the ``output`` folder.

    A job's logical batches are ``arrived_at`` intervals of length ``interval``. A micro-batch may contain any
    number of them, or part of one, so results do not depend on micro-batch boundaries.
    """

    interval = timedelta(seconds=3)
    # The output mode if :meth:`plan` keeps state in Spark's state store.
    state_mode: str | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = Folder(spark, output)

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        """Start, or resume from ``checkpoint``. With ``available_now``, process the available input and stop."""
        if self.output.exists("_started") and not Folder(self.spark, checkpoint).exists(
            "metadata"
        ):
            raise ValueError(
                f"{self.output.path} was written from another checkpoint, whose batch ids would clash"
            )
        trigger_interval = f"{to_micros(self.interval) // 1000} milliseconds"
        trigger = (
            {"availableNow": True}
            if available_now
            else {"processingTime": trigger_interval}
        )
        query = self._run(stream, checkpoint, self.process, trigger)
        self.output.create("_started")
        return query

    def subscribe(self, stream: DataFrame, checkpoint: str) -> None:
        """Permanently skip the files already in the source folder. Call before the first :meth:`start`.

        A no-op batch marks the files as processed in the checkpoint; only stateful jobs have to read them.
        Does nothing if the job has already subscribed or started.
        """
        if not self.output.exists("_started") and not Folder(
            self.spark, checkpoint
        ).names("commits"):
            # The optimizer would prune a constant-false filter, and the stateful operators with it.
            empty_stream = stream.filter(F.spark_partition_id() < 0)
            self._run(
                empty_stream, checkpoint, lambda batch, batch_id: None, {"once": True}
            ).awaitTermination()
            self.output.create("_started")

    def reject_table(self, input_schema: str) -> AppendTable:
        """Return the dead-letter table, which stores each rejected input row with its reason."""
        return AppendTable(
            self.spark, self.output / "rejected", f"{input_schema}, reason string"
        )

    def _run(
        self,
        stream: DataFrame,
        checkpoint: str,
        process_batch: Callable[[DataFrame, int], None],
        trigger: dict,
    ) -> StreamingQuery:
        def process_stateful_batch(batch: DataFrame, batch_id: int) -> None:
            # Fully consume the batch once so the state store commits, even if the sinks already have it.
            with cached(batch):
                batch.count()
                process_batch(batch, batch_id)

        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.state_mode or "append")
            .foreachBatch(process_stateful_batch if self.state_mode else process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        defaults = {
            name: value
            for name, value in STREAM_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with overridden(self.spark, defaults):
            return writer.start()
