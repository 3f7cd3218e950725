"""Point-in-time features computed from a user's history with an item just before each event arrived."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import interval_start
from tidewatch.operators.history import Retention
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.layout import ROWS_PER_TASK
from tidewatch.operators.ranking import top_per_key
from tidewatch.session import store

HOT_KEY_SLICE_INTERVAL = timedelta(minutes=10)

_USER_ITEM_KEY = ["user_name", "item"]
_SLICE_KEY = [*_USER_ITEM_KEY, "slice"]


def _running_top_k_indices(
    values: np.ndarray, is_valid: np.ndarray, group_ids: np.ndarray, count: int
) -> np.ndarray:
    """Return, per row, the indices of its group's top ``count`` valid values so far, largest first and padded with -1.

    The first level is the running maximum. The value each row displaces is a candidate for the next level.
    """
    order = np.append(-1, np.argsort(values))
    group_offset = group_ids * (len(values) + 1)
    ranks = np.where(is_valid, np.argsort(order)[1:], 0) + group_offset
    top_idx = np.full((count, len(values)), -1)
    for level in top_idx:
        running_max = np.maximum.accumulate(ranks)
        level[:] = order[running_max - group_offset]
        ranks = np.maximum(
            np.minimum(ranks, np.append(0, running_max[:-1])), group_offset
        )
    return top_idx.T


def _fill_running_top_k(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query row (null ``event_ms``) with its group's top ``count`` event times so far.

    Only the current top events are carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        new_key = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
            for name in _SLICE_KEY
        ]
        event_times = rows["event_ms"]
        is_event = rows["event_ms"].is_valid().to_numpy(zero_copy_only=False)
        group_ids = np.append(0, np.any(new_key, axis=0).cumsum())
        top_idx = _running_top_k_indices(
            event_times.fill_null(0).to_numpy(), is_event, group_ids, count
        )
        carryover = [rows.take(top_idx[-1][top_idx[-1] >= 0])]
        query_top_idx = top_idx[~is_event]
        offsets = pa.array(
            np.append(0, (query_top_idx >= 0).sum(axis=1).cumsum()), pa.int32()
        )
        latest_times = pa.ListArray.from_arrays(
            offsets, event_times.take(query_top_idx[query_top_idx >= 0])
        )
        yield rows.filter(pa.array(~is_event)).append_column("newest", latest_times)


def _add_latest_prior_events(
    queries: DataFrame, events: DataFrame, count: int
) -> DataFrame:
    """Add ``newest`` to each query row: the top ``count`` ``event_ms`` values in its group with an earlier ``time``."""
    combined = queries.unionByName(events, allowMissingColumns=True)
    # Nulls sort first, so a query row excludes events with the same timestamp.
    ordered = combined.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, "time", "event_ms"
    )
    schema = combined.withColumn("newest", F.lit(None).cast("array<bigint>")).schema
    return ordered.mapInArrow(partial(_fill_running_top_k, count=count), schema).drop(
        "event_ms"
    )


def _get_carryover_events(hot_key_events: DataFrame, count: int) -> DataFrame:
    """Return, per slice, the latest ``count`` events from its key's earlier slices, timestamped just before it starts."""

    def use_slice_as_time(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            *_USER_ITEM_KEY,
            F.lit(0).alias("slice"),
            df["slice"].alias("time"),
            *columns,
        )

    top_k = top_per_key(
        hot_key_events, _SLICE_KEY, [F.desc("event_ms")], count, "place"
    )
    carryover = _add_latest_prior_events(
        use_slice_as_time(top_k.filter(F.col("place") == 1)),
        use_slice_as_time(top_k, "event_ms"),
        count,
    )
    return carryover.select(
        *_USER_ITEM_KEY, "time", F.col("time") - 1, F.explode("newest")
    ).toDF(*_SLICE_KEY, "time", "event_ms")


def count_prior_events(
    events: DataFrame,
    retention: Retention = Retention(),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Count, per ``msg_id``, the ``prior_events`` for its user and item that were within ``retention`` on arrival.

    Only strictly earlier arrivals count, so later ones never change a row. ``oldest_ms`` and ``newest_ms`` bound
    the retained events. A user-item pair with more than ``rows_per_task`` events is split into time slices that
    are processed independently, each seeded with the latest events from all earlier slices.
    """
    events = store(events)
    hot_keys = (
        events.groupBy(*_USER_ITEM_KEY).count().filter(F.col("count") > rows_per_task)
    )
    is_hot = F.col("count").isNotNull()
    time = F.unix_micros("arrived_at")
    start = F.when(
        is_hot,
        F.unix_micros(interval_start(F.col("arrived_at"), HOT_KEY_SLICE_INTERVAL)),
    ).otherwise(0)
    sliced = events.join(
        prepare_lookup_table(hot_keys), _USER_ITEM_KEY, "left"
    ).withColumns({"slice": start, "time": time})

    history = sliced.select(*_SLICE_KEY, "time", "event_ms").union(
        _get_carryover_events(sliced.filter(is_hot), retention.cap)
    )
    with_history = _add_latest_prior_events(
        sliced.select(*_SLICE_KEY, "time", "msg_id").distinct(), history, retention.cap
    )
    retained = F.filter(
        "newest",
        lambda event_ms: retention.is_fresh(event_ms, F.timestamp_micros("time")),
    )
    return with_history.withColumn("kept", retained).select(
        "msg_id",
        *_USER_ITEM_KEY,
        F.size("kept").alias("prior_events"),
        F.array_min("kept").alias("oldest_ms"),
        F.array_max("kept").alias("newest_ms"),
    )
