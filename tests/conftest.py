import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local folder stands in for the cluster's shared one.
    shared = tempfile.mkdtemp(prefix="keelson-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keelson-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0_01():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")


@pytest.fixture(scope="session")
def sf0_001():
    return data_folder("sf0.001")
