import os
import tempfile

import pytest

from tariffscope.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    # Folder holding sf0.001, sf0.01, sf0.1 and odd; there is deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tariffscope-tests-")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
    }
    session = build_session("local[4]", "tariffscope-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{work}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
