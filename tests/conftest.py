from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tidewatch.operators.joins import BROADCAST_SETTING
from tidewatch.session import build_session
from tidewatch.sources.tables import SCHEMAS, from_rows

STRESS_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
}


def pytest_addoption(parser):
    help_text = "what all queries are checked on, by commas: folders under TEST_DATA_DIR, generated, single or empty"
    parser.addoption("--data", default="sf0.01,generated", help=help_text)
    parser.addoption(
        "--harsh",
        action="store_true",
        help="check them without broadcasts and with lost work",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.driver.memory": "6g",
        # Use only the C1 JIT compiler: it warms up faster, which suits many small jobs.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
        ),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, as a cluster would after an executor loss.
    session = build_session("tests", "local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and either a schema or a declared table name."""
    return lambda schema, rows: from_rows(
        spark, list(rows), SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def apply(table):
    """Return a helper that applies a column function to a list of values and collects the results in order."""

    def run(function, values, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in values])
        return df.select(function(df.value)).toArrow().column(0).to_pylist()

    return run


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, spark):
    """Run a test twice: once with broadcast joins enabled and once with them disabled."""
    settings = (
        [BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
        if request.param == "shuffled"
        else []
    )
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield request.param
    for setting in settings:
        spark.conf.unset(setting)


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.fixture(scope="module")
def conditions(request, spark):
    if not request.config.getoption("--harsh"):
        yield
        return
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(2):
            simulate_executor_loss(spark)

    for name, value in STRESS_SETTINGS.items():
        spark.conf.set(name, value)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        yield
        stop_event.set()
    future.result()
    for name in STRESS_SETTINGS:
        spark.conf.unset(name)
