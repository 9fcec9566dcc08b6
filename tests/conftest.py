import contextlib

import pytest

from riskframe.session import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    data_dir,
    session_settings,
    write_sources,
)

TEST_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark in an empty directory so that, as on a cluster, its Python workers cannot import the package."""
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", TEST_SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_sources():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
