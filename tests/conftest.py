import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import make_edge_case_tables, write_shop_tables
from tillbook.session import get_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unusual_spark(spark: SparkSession) -> SparkSession:
    """Session with auto-broadcast joins and ANSI mode disabled, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Session without AQE coalescing, so small shuffles keep multiple partitions, as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)
