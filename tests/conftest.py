import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eventide.session import build_session

    session = build_session(
        "eventide-tests", master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own shared folder when the session has none.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]
