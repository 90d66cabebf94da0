import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitrine-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.vitrine.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_root():
    return _root("sf0.001")


@pytest.fixture(scope="session")
def small_root():
    return _root("sf0.01")


@pytest.fixture(scope="session")
def large_root():
    return _root("sf0.1")


@pytest.fixture(scope="session")
def odd_root():
    return _root("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vitrine-run-")
