import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from lockstep.workspace import ROWS_PER_BLOCK_KEY, settings

TEST_JVM_OPTIONS = "-XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", TEST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    """Force large-input plans on small data by using tiny blocks and disabling broadcast joins."""
    with settings(
        spark, {ROWS_PER_BLOCK_KEY: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.001")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
