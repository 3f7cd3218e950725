"""Check that the tables written by streaming queries do not depend on micro-batch boundaries."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, data_folder
from tidewatch.plans.catalog import discover_queries
from tidewatch.sources import feeds
from tidewatch.sources.folders import FolderTable
from tidewatch.sources.intervals import IntervalPartitionedTable
from tidewatch.sources.tables import SCHEMAS, table_path
from tidewatch.streaming import replay
from tidewatch.streaming.job import StreamJob

NUM_BATCHES = 3
# A third of this span is not a multiple of any job's interval, so each micro-batch boundary falls mid-interval.
SPAN_MICROS = 100_000_000
# Approximate results may vary within their error bound, and a job that subscribes after a week misses this short feed.
EXCLUDED_STREAMS = {"frequent_words_approx_stream", "folder_tail_stream"}
STREAMS = {
    name: query
    for name, query in discover_queries().items()
    if name.endswith("_stream") and name not in EXCLUDED_STREAMS
}


def squeezed(feed: pa.Table) -> pa.Table:
    """Space the feed's arrival timestamps evenly over SPAN_MICROS, preserving their order."""
    timestamps, rank = np.unique(
        feed["arrived_at"].cast(pa.int64()).to_numpy(), return_inverse=True
    )
    rescaled_timestamps = timestamps[
        -1
    ] // SPAN_MICROS * SPAN_MICROS + rank * SPAN_MICROS // max(rank.max(), 1)
    field = feed.field("arrived_at")
    return feed.set_column(
        feed.column_names.index(field.name),
        field,
        pa.array(rescaled_timestamps).cast(field.type),
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("squeezed")
    for name in SCHEMAS:
        source = table_path(data_folder("sf0.01"), name)
        target = output_dir / f"{name}.parquet"
        if "arrived_at" in SCHEMAS[name]:
            feed = squeezed(pq.read_table(source))
            target.mkdir()
            for part in range(NUM_BATCHES):
                pq.write_table(
                    feed.take(np.arange(part, len(feed), NUM_BATCHES)),
                    target / f"{part}.parquet",
                )
        else:
            shutil.copy(source, target)
    return str(output_dir)


def read_job_tables(job: StreamJob) -> dict[str, pa.Table]:
    sinks = {
        name: table
        for name, table in vars(job).items()
        if isinstance(table, FolderTable | IntervalPartitionedTable)
    }
    # Drop the version column, since it holds the ID of the micro-batch that wrote the row.
    tables = {name: table.read().drop("version") for name, table in sinks.items()}
    if "ledger" in tables:
        # Compare only the counters, since the ledger also holds firings from just the last micro-batch.
        tables["ledger"] = job.counters()
    return {
        name: df.toArrow() for name, df in {**tables, "result": job.result()}.items()
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run each selected query on its unsplit and split feed, recording the micro-batch count and stored tables."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    thread_state = threading.local()
    original_start = StreamJob.start
    futures = {}

    def start_and_record(job, *args, **kwargs):
        thread_state.job, thread_state.query = job, original_start(job, *args, **kwargs)
        return thread_state.query

    def run_stream(name):
        STREAMS[name](spark, data_dir)
        return thread_state.query.lastProgress.batchId + 1, read_job_tables(
            thread_state.job
        )

    for num_batches, batch_bytes in ((1, feeds.BATCH_BYTES_PER_CORE), (NUM_BATCHES, 1)):
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
            patch.setattr(StreamJob, "start", start_and_record)
            patch.setattr(
                replay, "_load_count", lambda *_, num_batches=num_batches: num_batches
            )
            patch.setattr(feeds, "BATCH_BYTES_PER_CORE", batch_bytes)
            futures[num_batches] = {
                name: pool.submit(run_stream, name) for name in query_names
            }
    return futures


@pytest.mark.parametrize("name", STREAMS)
def test_stored_tables_are_unaffected_by_mid_interval_batch_boundaries(name, runs):
    (_, single_batch_tables), (num_batches, multi_batch_tables) = (
        runs[1][name].result(),
        runs[NUM_BATCHES][name].result(),
    )
    assert num_batches >= NUM_BATCHES and len(single_batch_tables["result"]) > 0
    assert multi_batch_tables.keys() == single_batch_tables.keys()
    for table_name in single_batch_tables:
        assert_same_rows(
            multi_batch_tables[table_name], single_batch_tables[table_name]
        )
