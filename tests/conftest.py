import os

import pytest

from procedure_costs.session import build_session
from procedure_costs.sources.tables import Warehouse
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # `count_rows_read` looks up every stage of its jobs, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
            "spark.log.level": "OFF",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable automatic broadcast joins so small test tables exercise the large-table code paths."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing the shuffle partitions of small test tables into one."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
