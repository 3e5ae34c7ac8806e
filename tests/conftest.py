from __future__ import annotations

import pytest

from tests import awkward, golden
from tests.support import sample_data_dir, settings
from tests.writing import write_tables
from viatica.session import start_session


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so small inputs shuffle and join like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def sample_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def any_tables(request):
    """Parametrize a test over the generated sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def all_tables(sample_tables, awkward_tables, empty_tables):
    return [sample_tables, awkward_tables, empty_tables]


@pytest.fixture(scope="session")
def golden_files(tmp_path_factory):
    return golden.write_files(tmp_path_factory.mktemp("golden"))
