"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.layout import sample_by_id


def bounded_sample(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by id hash, so the result is deterministic across reruns and retries.

    Presampling keeps about ``2 * limit`` rows. Without it, every partition would send ``limit`` rows to a single task.
    """
    presampled_df = sample_by_id(
        df, id_column, min(1.0, (2 * limit + 100) / max(df.count(), 1)), seed=0
    )
    return presampled_df.orderBy(F.hash(id_column), id_column).limit(limit)
