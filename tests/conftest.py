import os
import tempfile

import pytest

from lifelog.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lifelog-tests", shuffle_partitions=4,
                            extra={"spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lifelog-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lifelog-test-")
