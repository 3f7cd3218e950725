"""A ``foreachBatch`` sink for keyed state, partitioned by a hash of the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.folders import MergeFunction, PartitionedTable

BUCKETS = 16


class BucketedTable(PartitionedTable):
    """A ``PartitionedTable`` hash-bucketed by ``key``. The bucket count cannot change after the first batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: MergeFunction,
        buckets: int = BUCKETS,
    ):
        def merge_buckets(df: DataFrame) -> DataFrame:
            return self._with_bucket(merge(df.drop("bucket")).filter(self._keep))

        super().__init__(spark, path, f"{schema}, bucket int", "bucket", merge_buckets)
        self._key = key
        self._buckets = buckets
        self._keep = F.lit(True)
        self._marker = f"_whole-buckets-{buckets}"
        if buckets < 1:
            raise ValueError(f"buckets must be at least 1, not {buckets}")
        if self._folder.names() and not self._folder.exists(self._marker):
            raise ValueError(
                f"{path} was not written with {buckets} buckets, each stored whole"
            )

    def upsert(
        self, updates_df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> None:
        """Merge ``updates_df`` into the affected buckets. Replaying a batch ID is a no-op.

        Rewritten rows that fail the ``keep`` predicate are dropped. A bucket that would become empty is left
        unchanged, so ``keep`` must also reject all older rows for a dropped key, as a TTL filter does.
        """
        self._keep = F.lit(True) if keep is None else keep
        self._folder.create(self._marker)
        self.write(self._with_bucket(updates_df), batch_id)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given ``keys``."""
        df = super().read()
        return (df if keys is None else df.join(keys, self._key, "left_semi")).select(
            *self._schema.names[:-1]
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.hash(self._key), self._buckets))
