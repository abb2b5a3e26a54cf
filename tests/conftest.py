import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citybeat-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("citybeat-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"


@pytest.fixture(scope="session")
def sf001():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
