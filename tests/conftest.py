import tempfile

import pytest

from tabsense.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "tabsense-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
