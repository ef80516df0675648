"""Spark session and dataset fixtures shared by all tests."""

import os
import shutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from nosomine.operators.joins import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS
from nosomine.session import build_session
from tests import small_corpus
from tests.expected import SqlOracle
from tests.side_by_side import start_tests

TEST_OPTIONS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=768m"
    ),
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(TEST_OPTIONS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Create a session with low size thresholds so small inputs exercise large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(SLICE_ROWS, "2")
    session.conf.set(TILE_ROWS, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "0")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small(tmp_path_factory: pytest.TempPathFactory) -> SqlOracle:
    """Return a SQL oracle over the hand-written tables."""
    return SqlOracle(small_corpus.write(tmp_path_factory.mktemp("small")))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> SqlOracle:
    """Combine the generated tables with hand-written edge cases, whose numeric IDs are offset."""
    source_dir = f"{data_dir}/sf0.01"
    folder = tmp_path_factory.mktemp("sample")
    for table, rows in small_corpus.TABLES.items():
        offset_rows = [
            (key + 10**9 if isinstance(key, int) else key, *rest) for key, *rest in rows
        ]
        small_corpus.append_parquet_file(folder, table, offset_rows)
        shutil.copy(
            f"{source_dir}/{table}.parquet",
            folder / f"{table}.parquet/generated.parquet",
        )
    return SqlOracle(str(folder))


@pytest.fixture(scope="session")
def shared_threads() -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(8)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", autouse=True)
def side_by_side(
    request: pytest.FixtureRequest, shared_threads: ThreadPoolExecutor
) -> Iterator:
    module_pool = ThreadPoolExecutor(4)
    if not request.config.getoption("--one-at-a-time", default=False):
        start_tests(request, shared_threads, early=True)
        start_tests(request, module_pool, early=False)
    yield
    module_pool.shutdown(cancel_futures=True)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--one-at-a-time", action="store_true", help="run no tests in threads"
    )
