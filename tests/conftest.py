import os

import pytest

from assaylake.session import ROWS_PER_TASK_KEY, build_session
from tests import awkward, support


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a DST time zone, which must not affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.compress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[4, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with support.settings(spark, support.LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test with small-table plans, then large-table plans that split all but tiny groups."""
    conf = (
        support.LARGE_DATA_CONF | {ROWS_PER_TASK_KEY: 4}
        if request.param == "large"
        else {}
    )
    with support.settings(spark, conf):
        yield


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Provide the sample data with small-table plans and edge-case data with large-table plans."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
