"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from dealwright.primitives.groups import MAX_GROUP_ROWS_SETTING
from dealwright.session import get_session
from dealwright.sources.warehouse import BUCKETS_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            BUCKETS_SETTING: "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    original = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def all_groups_crowded(settings):
    """Force every group through the code path for oversized groups."""
    settings({MAX_GROUP_ROWS_SETTING: "0"})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic export of about 30,000 deals."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small edge-case export with many nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample exports."""
    return request.getfixturevalue(request.param)
