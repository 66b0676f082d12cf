import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from tests.helpers import NO_BROADCAST_OR_COALESCE_CONF, settings
from tests.odd_book import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "riskloom tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Parallel GC, larger code caches, small buffers and fewer shuffle files speed up tests on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small data takes large-data code paths."""
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_book():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_book():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_book"))
