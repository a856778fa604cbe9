import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import build_session
from tests.support.records import arrow_table, write_sources

_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # By default, even a tiny sort or aggregation would zero a memory page of 32 MB or more.
    "spark.buffer.pageSize": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # This time zone set its clocks back on 1 March 2024, which must not affect any result.
    "spark.sql.session.timeZone": "Asia/Almaty",
    # The suite runs many tiny queries, so the optimising JIT compiler isn't worth its overhead.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes raw tables, given as lists of records, to a temporary folder."""
    return lambda **tables: str(
        write_sources(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a function that creates a DataFrame from a DDL schema and row tuples."""
    return lambda ddl, rows: spark.createDataFrame(arrow_table(ddl, rows), ddl)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="module")
def for_each_job(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that submits a scenario for each ``job`` in the module's selected tests.

    Query planning dominates the runtime on tiny inputs, so several jobs run concurrently.
    """
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    jobs = dict.fromkeys(
        spec.params["job"] for spec in callspecs if spec and "job" in spec.params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda scenario: {job: pool.submit(scenario, job) for job in jobs}
        pool.shutdown(cancel_futures=True)
