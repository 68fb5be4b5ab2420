import os
import tempfile
import time

import pytest

from lodestar.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Python-side timestamps of collected rows are rendered in the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    ckpt = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]", "lodestar-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows next to the scale factors")
    return path
