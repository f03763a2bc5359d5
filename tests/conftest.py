import os
import tempfile

import pytest

from orderflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores="*",
        app_name="orderflow-tests",
        shuffle_partitions="8",
        **{"spark.driver.memory": "4g", "spark.sql.execution.arrow.pyspark.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="orderflow-test-")
