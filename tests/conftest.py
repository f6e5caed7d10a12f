import os
import sys

import pytest

from spendloom.plans.warehouse import Warehouse
from spendloom.queries.snapshot import DEFAULT_SETTINGS
from spendloom.session import build_session
from tests.damage import write_damaged_copy

JAVA_OPTIONS = ["-XX:+UseParallelGC"]
if sys.platform == "linux":
    # Without its native library, Hadoop starts a process for every local file it creates.
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")

SESSION_OPTIONS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Use neither UTC nor the billing time zone, to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", SESSION_OPTIONS)


@pytest.fixture(scope="session")
def tables():
    """Return the path to the folder of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def damaged_tables(tables, tmp_path_factory):
    """Return the path to a few weeks of sample data with duplicate rows and nulls at every nesting level."""
    folder = tmp_path_factory.mktemp("damaged")
    write_damaged_copy(tables, folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), DEFAULT_SETTINGS)
