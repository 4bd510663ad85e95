import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import small_week
from tests.awkward_tables import generate_edge_case_tables
from tests.support import NO_BROADCAST, make_df, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Results must not depend on the time zone, so run all tests in one with daylight saving.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the test tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def path(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with default settings and with automatic broadcast joins disabled."""
    with settings(spark, NO_BROADCAST if request.param == "shuffle" else {}):
        yield


@pytest.fixture
def reviews(spark):
    return make_df(spark, "reviews", small_week.REVIEWS)


@pytest.fixture
def reviewers(spark):
    """Reviewer 1 is staff; 2 to 5 are volunteers."""
    return make_df(spark, "reviewers", small_week.REVIEWERS)
