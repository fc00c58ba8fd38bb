import pytest

from leaselens.session import build_session
from tests import odd_tables, side_by_side
from tests.support import LARGE_TABLE_SETTINGS, session_with_settings


def pytest_configure(config):
    config.pluginmanager.register(side_by_side)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: tests run thousands of jobs too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    return session_with_settings(spark, LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def cluster(spark):
    """Session with large-table settings and fewer shuffle partitions, for operators with many stages."""
    return session_with_settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "4"}
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())
