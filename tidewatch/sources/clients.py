"""Write rows through a caller-supplied client to data stores that have no Spark connector."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = 64

SendChunk = Callable[[pa.Table], None]
WriterFactory = Callable[[int], AbstractContextManager[SendChunk]]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield Arrow tables of exactly ``chunk_size`` rows, followed by a smaller one if any rows remain."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        full_chunks_end = len(table) - len(table) % chunk_size
        yield from (
            table.slice(start, chunk_size)
            for start in range(0, full_chunks_end, chunk_size)
        )
        remainder = (
            table.slice(full_chunks_end).to_batches()
            if full_chunks_end < len(table)
            else []
        )
    if remainder:
        yield pa.Table.from_batches(remainder)


def write_in_chunks(
    df: DataFrame, open_writer: WriterFactory, chunk_size: int = CHUNK_SIZE
) -> int:
    """Write ``df`` as Arrow tables of up to ``chunk_size`` rows, opening one writer per non-empty partition.

    ``open_writer(partition_id)`` runs on the executor and returns a context manager that yields the function
    to call per chunk. On error, the context manager still exits and the job fails. A retried task resends its
    rows, so writers should upsert by key or commit only on a successful exit. Returns the number of rows sent.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, chunk_size)
        rows_sent = 0
        first_chunk = next(chunks, None)
        if first_chunk is not None:
            with open_writer(TaskContext.get().partitionId()) as send:
                for chunk in chain([first_chunk], chunks):
                    send(chunk)
                    rows_sent += len(chunk)
        yield pa.record_batch({"sent": [rows_sent]})

    return (
        df.mapInArrow(send_partition, "sent bigint").agg(F.sum("sent")).first()[0] or 0
    )


def make_folder_writer(path: str) -> WriterFactory:
    """Return a writer factory that writes one Parquet file per partition, adding ``writer_id`` and ``chunk_no``.

    Each file is written to a temporary path and renamed once complete. The final name depends only on the
    partition ID, so task retries do not create duplicates.
    """

    @contextmanager
    def open_writer(partition_id: int) -> Iterator[SendChunk]:
        filesystem, output_dir = fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
        filesystem.create_dir(output_dir)
        writer_id, temp_path = (
            f"writer-{partition_id:05d}",
            f"{output_dir}/_{uuid.uuid4().hex}",
        )
        writer, chunk_no = None, 0

        def send(chunk: pa.Table) -> None:
            nonlocal writer, chunk_no
            chunk_no += 1
            chunk = chunk.append_column("writer_id", pa.repeat(writer_id, len(chunk)))
            chunk = chunk.append_column(
                "chunk_no", pa.repeat(pa.scalar(chunk_no, pa.int32()), len(chunk))
            )
            writer = writer or stack.enter_context(
                pq.ParquetWriter(temp_path, chunk.schema, filesystem=filesystem)
            )
            writer.write_table(chunk)

        with ExitStack() as stack:
            yield send
        filesystem.move(temp_path, f"{output_dir}/{writer_id}.parquet")

    return open_writer
