import os
import tempfile

import pytest

from skein.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("skein-tests", master="local[4]", partitions=8)
    if not session.sparkContext.getCheckpointDir():
        # no shared checkpoint folder configured for this local session: use a private one
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
