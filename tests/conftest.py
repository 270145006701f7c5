import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _session_module():
    from datacollab import session

    return session


@pytest.fixture(scope="session")
def spark():
    s = _session_module().build_session(
        "local[4]", app_name="datacollab-tests", shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="datacollab-tests-"),
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="datacollab-test-out-")
