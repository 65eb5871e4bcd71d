from contextlib import ExitStack

import pytest

from lotline.operators.skew import HOT_ROWS_CONFIG_KEY
from lotline.session import build_session, session_setting
from tests.awkward_tables import generate_edge_case_tables
from tests.support import sample_data_dir, write_data_folder

# Force small test inputs through the code paths meant for large tables, in a non-UTC session time zone.
_STRESS_SETTINGS = {
    HOT_ROWS_CONFIG_KEY: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lotline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained_spark(spark):
    with ExitStack() as stack:
        for name, value in _STRESS_SETTINGS.items():
            stack.enter_context(session_setting(spark, name, value))
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
