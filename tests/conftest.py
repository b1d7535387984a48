import os
from pathlib import Path

import pytest

from axlehouse.operators.joins import BROADCAST_LIMIT_SETTING
from axlehouse.session import build_session
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # A time zone with DST exposes unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # Keep the shuffle metrics up to date.
            "spark.ui.liveUpdate.period": "0",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts so that every join uses its large-table strategy."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    with session_settings(spark, dict.fromkeys(config_keys, "-1")):
        yield
