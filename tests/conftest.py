import os
import tempfile

import pytest

from shift_audit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="shift-audit-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shift-audit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sample tables at several scales (sf0.001, sf0.01, sf0.1)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shift-audit-test-")
