import os
import tempfile

import pytest

from rankmatch.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="rankmatch-test-")
    s = build_session("local[4]", "rankmatch-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ck,
        "spark.driver.memory": "4g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def data():
    """The smallest regular tables, for jobs that run end to end several times."""
    return os.path.join(data_root(), "sf0.001")
