from __future__ import annotations

import pytest

from feedsift.operators.lexicons import Lexicons
from feedsift.session import build_session
from feedsift.settings import configured
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(
        sample_dir("sf0.001"), str(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def lexicons(spark):
    return Lexicons.from_folder(spark, sample_dir("sf0.001"))


@pytest.fixture
def large_data(spark):
    """Force every operator to use its large-data code path."""
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large_data")
