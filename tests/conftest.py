import os
from pathlib import Path

import pytest

from ballotry.session import HOT_GROUP_ROWS, build_session, session_options
from ballotry.storage.scratch import CHECKPOINT_DIR_KEY
from ballotry.streaming.runner import PLAIN_CHECKPOINTS
from tests.awkward import write_edge_case_tables

# Treat nearly every key as hot, disable auto-broadcast joins, and use a time zone with a DST change on a voting day.
STRESS_CONF = {
    HOT_GROUP_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ballotry-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            PLAIN_CHECKPOINTS: "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def strained(spark):
    with session_options(spark, STRESS_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample tables (default config) and the edge-case tables (``STRESS_CONF``)."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
