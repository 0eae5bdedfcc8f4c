import os
from pathlib import Path

import pytest

from logwharf.session import build_session
from logwharf.storage.files import Location
from logwharf.storage.warehouse import Warehouse
from tests import odd_archive

# The suite runs thousands of tiny jobs that finish before the optimising JIT compiler would pay off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory):
    """Return dataset directories by name: two samples, one with edge-case rows and one empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": odd_archive.write(
            tmp_path_factory.mktemp("odd"), odd_archive.generate_datasets()
        ),
        "empty": odd_archive.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def folder(spark, tmp_path):
    """Return a temporary directory managed by the caller rather than the library."""
    return Location(spark, tmp_path)


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")
