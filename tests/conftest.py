import os
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from quayside.session import build_session
from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quayside-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark):
    """Run a test twice to cover the query plans for both small and large inputs."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of a new, empty in-memory Derby database in the driver JVM. No port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:db{uuid4().hex};create=true"
