from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starmill.query_index import discover_queries
from starmill.sources.warehouse import Warehouse
from tests.builders import write_extract
from tests.messy_shop import write_messy_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session without the recommended settings, since jobs must work in any session."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.appName("starmill-tests")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing so small inputs execute like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def start_selected(request):
    """Submit a check for each query ``name`` that parametrizes this module's selected tests.

    Tiny Spark jobs are mostly idle, so several run concurrently. Queries that publish to the
    catalog run serially on a single thread.
    """
    queries = discover_queries()
    cases = [item for item in request.session.items if item.module is request.module]
    names = [
        case.callspec.params["name"] for case in cases if hasattr(case, "callspec")
    ]
    parallel_executor = ThreadPoolExecutor(3)
    serial_executor = ThreadPoolExecutor(1)

    def get_executor(name: str) -> ThreadPoolExecutor:
        publishes = (
            ".plans." in queries[name].__module__ or name == "stream_ingest_drops"
        )
        return serial_executor if publishes else parallel_executor

    yield lambda check: {
        name: get_executor(name).submit(check, queries[name]) for name in names
    }
    for executor in (parallel_executor, serial_executor):
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a real warehouse, then drop its schemas so the next test can reuse their names."""
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    for (schema,) in spark.sql("SHOW SCHEMAS").collect():
        if schema != "default":
            spark.sql(f"DROP SCHEMA {schema} CASCADE")


@pytest.fixture(scope="session")
def sample_extracts():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(sample_extracts):
    return os.path.join(sample_extracts, "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_extracts):
    return os.path.join(sample_extracts, "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_messy_shop(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))
