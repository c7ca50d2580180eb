import os
import tempfile

import pytest

from navlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="navlake-tests", master="local[4]", shuffle_partitions=8,
                            spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="navlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
