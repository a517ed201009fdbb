import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from rentalytics.session import build_session, checkpoint_root
    session = build_session(
        "rentalytics-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the environment names one; a local
    # session without it gets a fresh temporary folder.
    checkpoint_root(session)
    yield session
    session.stop()
