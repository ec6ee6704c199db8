import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from peergrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="peergrid-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="module", autouse=True)
def released():
    """Frames that a module's tests have kept in memory go with it."""
    yield
    session = SparkSession.getActiveSession()
    if session:
        session.catalog.clearCache()
