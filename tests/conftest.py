import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clientele-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clientele-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="clientele-run-")
