import os
import tempfile

import pytest

from tickwatch.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tickwatch-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tickwatch-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tickwatch-work-")
