"""Exactly-once ``foreachBatch`` sinks backed by plain directories: append, upsert by key, and merge by partition.

Spark may replay a batch after a failure. Each sink writes the batch to a hidden directory and then renames it
to a name containing the batch ID, so commits are atomic and replays are idempotent. The file system must
support atomic directory renames, and each table must have a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.operators.layout import cluster_by
from tidewatch.session import materialize
from tidewatch.sources.filesystem import Folder

# Number of batches to retain a superseded directory for, so that in-flight reads can finish.
RETAINED_BATCHES = 100

MergeFunction = Callable[[DataFrame], DataFrame]


class FolderTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        form: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._form = form
        self._made: set[str] = set()

    def _commit(self, df: DataFrame, name: str) -> None:
        temp_dir = f"_attempt-{uuid.uuid4().hex}"
        conformed_df = df.select(*self._schema.names).to(self._schema)
        conformed_df.write.save(
            self._folder / temp_dir, self._form, partitionBy=self._partition_by
        )
        self._folder.rename(temp_dir, name)

    def _scan(self, names: Iterable[str]) -> DataFrame:
        paths = [self._folder / name for name in names]
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*null_columns).limit(0)
        reader = (
            self._spark.read.format(self._form)
            .schema(self._schema)
            .option("basePath", self._folder.path)
        )
        return reader.load(paths).select(*self._schema.names)

    def _batch_ids(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch_id=")) for name in self._folder.names()
        )

    def _retire(self, superseded_dirs: Iterable[str]) -> None:
        """Delete directories this instance wrote, and archive those from earlier runs so that listings skip them."""
        for name in superseded_dirs:
            if name in self._made:
                self._made.remove(name)
                self._folder.remove(name)
            else:
                self._folder.create("_superseded")
                self._folder.rename(name, f"_superseded/{name}")


class AppendTable(FolderTable):
    """An append-only table with one ``batch_id=N`` directory per batch, readable by any Spark job."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self._folder.exists(f"batch_id={batch_id}"):
            self._commit(df, f"batch_id={batch_id}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        name = "" if batch_id is None else f"batch_id={batch_id}"
        return self._scan([name] if self._folder.exists(name) else [])


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches={self.first}-{self.last}"


class KeyedTable(FolderTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` combines rows with the same key, for example by sum or latest version, and must be associative.
    Each batch writes only its changes. Every ``fan_in``-th batch also compacts the preceding directories, so
    the directory count and write amplification grow logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction = lambda df: df,
        fan_in: int = 4,
    ):
        super().__init__(spark, path, schema)
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self._merge, self._fan_in = merge, fan_in

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: int,
        keep: Column | None = None,
        compact: bool = False,
    ) -> None:
        """Upsert ``changes_df``, which must already be reduced by ``merge``.

        ``compact`` rewrites the whole table. Rewritten rows that fail the ``keep`` predicate are dropped. Without
        full compaction, ``keep`` must also reject all older rows with the same key, as an expiry filter does.
        """
        ranges = self._spans()
        if ranges and batch_id <= ranges[-1].last:
            return
        lookback = 1
        while (batch_id + 1) % (lookback * self._fan_in) == 0:
            lookback *= self._fan_in
        to_compact = [
            batch_range
            for batch_range in ranges
            if compact or batch_range.last > batch_id - lookback
        ]
        df = changes_df.select(*self._schema.names)
        if to_compact:
            df = self._merge(
                df.union(self._scan(batch_range.name for batch_range in to_compact))
            )
        name = _BatchRange(
            to_compact[0].first if to_compact else batch_id, batch_id
        ).name
        self._advance(df if keep is None else df.filter(keep), name, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of this batch."""
        if all(batch_range.last < batch_id for batch_range in self._spans()):
            self._advance(df, _BatchRange(0, batch_id).name, batch_id)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the snapshot ``before`` a batch, which that batch must use as its base state.

        If ``keys`` is given, only rows with those keys are merged and returned.
        """
        ranges = self._spans(before)
        df = self._scan(batch_range.name for batch_range in ranges)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(*self._schema.names)
        return self._merge(df).select(*self._schema.names) if len(ranges) > 1 else df

    def _advance(self, df: DataFrame, name: str, batch_id: int) -> None:
        self._commit(df, name)
        self._made.add(name)
        cutoff = batch_id - RETAINED_BATCHES
        self._retire(
            r.name
            for r in set(self._listed()) - set(self._spans(cutoff))
            if r.last < cutoff
        )

    def _listed(self) -> list[_BatchRange]:
        return [
            _BatchRange(*map(int, name.removeprefix("batches=").split("-")))
            for name in self._folder.names()
        ]

    def _spans(self, before: int | None = None) -> list[_BatchRange]:
        """Return the batch ranges that have not been superseded by a later one, oldest first."""
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(self._listed(), key=lambda r: r.last):
            if before is None or batch_range.last < before:
                active_ranges = [
                    *(r for r in active_ranges if r.last < batch_range.first),
                    batch_range,
                ]
        return active_ranges


class PartitionedTable(FolderTable):
    """A copy-on-write table in which each batch rewrites only the affected partitions.

    Suited to daily or monthly aggregates, which have few partitions and update only the most recent ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        merge: MergeFunction,
    ):
        super().__init__(spark, path, schema, [partition])
        self._partition, self._merge = partition, merge

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge ``changes_df`` into the affected partitions. Batch IDs must increase; a replay is a no-op."""
        if any(batch_id <= committed_id for committed_id in self._batch_ids()):
            return
        changes_df = materialize(changes_df.select(*self._schema.names))
        current_dirs = self._current()
        affected = (
            [row[0] for row in changes_df.select(self._partition).distinct().collect()]
            if current_dirs
            else []
        )
        existing_df = self._scan(current_dirs).filter(
            F.col(self._partition).isin(affected)
        )
        self._commit(
            cluster_by(self._merge(changes_df.union(existing_df)), self._partition),
            f"batch_id={batch_id}",
        )
        self._made.add(f"batch_id={batch_id}")
        cutoff = batch_id - RETAINED_BATCHES
        old_dirs = {
            f"batch_id={committed_id}"
            for committed_id in self._batch_ids()
            if committed_id < cutoff
        }
        self._retire(old_dirs - {name.split("/")[0] for name in self._current(cutoff)})

    def read(self) -> DataFrame:
        return self._scan(self._current())

    def _current(self, before: int | None = None) -> list[str]:
        """Return the latest directory for each partition."""
        batches = [
            f"batch_id={batch_id}"
            for batch_id in self._batch_ids()
            if before is None or batch_id < before
        ]
        latest_by_partition = {
            partition: batch
            for batch in batches
            for partition in self._folder.names(batch)
        }
        return [
            f"{batch}/{partition}" for partition, batch in latest_by_partition.items()
        ]
