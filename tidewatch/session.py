"""Spark session setup for the CLI, and shared storage for intermediate tables."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.filesystem import Folder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Plans are rebuilt for every batch: reuse their generated code, and skip recording Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OVERRIDE_LOCK = threading.RLock()


def build_session(
    name: str = "tidewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect query results."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps its own copy of them."""
    with _OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tidewatch-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion, unless the session already configures it."""
    with _OVERRIDE_LOCK:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def store(
    rows: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet, by default in the shared directory, and read them back.

    Prefer this to :func:`materialize` for large tables: reads benefit from compression and column pruning, and
    upstream shuffle files are deleted immediately. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with _enable_shuffle_cleanup(spark):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a :func:`store` wrapper for a job's intermediate tables, which are deleted when the block exits."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    job_subdir = f"steps-{uuid.uuid4().hex}"
    try:
        yield lambda rows, options=None: store(
            rows, shared_dir / f"{job_subdir}/{uuid.uuid4().hex}", options
        )
    finally:
        shared_dir.remove(job_subdir)
