import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("martforge-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir().parent / "odd"
    if not path.exists():
        path = data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(path)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="martforge-case-")
