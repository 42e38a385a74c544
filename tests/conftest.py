import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("shelfstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstat-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
