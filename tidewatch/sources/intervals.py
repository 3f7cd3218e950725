"""A ``foreachBatch`` sink partitioned by time interval, so that each batch modifies only its own intervals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sources.filesystem import Folder
from tidewatch.sources.folders import AppendTable
from tidewatch.sources.tables import from_rows


class IntervalPartitionedTable:
    """Table ``name`` under a job's ``output``, stored as plain files in ``start_ms=<interval>/batch_id=<N>``.

    Each batch is staged in full and then published by directory renames, which a replay resumes if interrupted.
    Replaced data is archived under ``superseded``, so the table contains only current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: Folder,
        name: str,
        schema: str,
        form: str = "parquet",
    ):
        self._spark = spark
        self._output = output
        self._name = name
        self._form = form
        self._schema = f"{schema}, start_ms bigint"
        staging_schema = f"{self._schema}, batch_id bigint"
        self._staged = AppendTable(
            spark,
            output / f"staged/{name}",
            staging_schema,
            ["start_ms", "batch_id"],
            form,
        )

    def stage(self, df: DataFrame, batch_id: int) -> None:
        self._staged.write(df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def publish(self, batch_id: int, replace: bool = False) -> None:
        """Append each staged interval to the table, or overwrite its partition if ``replace`` is set."""
        output = self._output
        batch_dir = f"batch_id={batch_id}"
        output.create(self._name)
        for partition in output.names(f"staged/{self._name}/{batch_dir}"):
            staging_dir = f"staged/{self._name}/{batch_dir}/{partition}"
            target_dir = f"{self._name}/{partition}"
            if not output.exists(target_dir):
                output.rename(staging_dir, target_dir)
            elif output.exists(f"{staging_dir}/{batch_dir}"):
                for old_batch_dir in output.names(target_dir) if replace else ():
                    output.create(f"superseded/{target_dir}")
                    output.rename(
                        f"{target_dir}/{old_batch_dir}",
                        f"superseded/{target_dir}/{old_batch_dir}",
                    )
                output.rename(f"{staging_dir}/{batch_dir}", f"{target_dir}/{batch_dir}")

    def read(self, starts_ms: Iterable[int] | None = None) -> DataFrame:
        """Read the published rows for all intervals, or only for those starting at ``starts_ms``."""
        dirs = (
            [self._name]
            if starts_ms is None
            else [f"{self._name}/start_ms={start}" for start in starts_ms]
        )
        paths = [self._output / name for name in dirs if self._output.exists(name)]
        if not paths:
            return from_rows(self._spark, [], self._schema)
        df = self._spark.read.load(
            paths,
            self._form,
            self._schema,
            basePath=self._output / self._name,
            lineSep="\n",
        )
        return df.select(*StructType.fromDDL(self._schema).names)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the published partitions whose ``start_ms`` appears in ``df``."""
        if not self._output.exists(self._name):
            return self.read([])
        return self.read(
            row.start_ms for row in df.select("start_ms").distinct().collect()
        )
