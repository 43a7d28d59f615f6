"""Shared fixtures for the Spark session and test data directories."""

import pytest

from rooftally.schema import CORE_TYPES, to_ddl
from rooftally.session import build_session
from tests import made_up
from tests.event_log import UNUSED_EVENTS
from tests.support import LARGE_DATA_SETTINGS, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
        "spark.driver.memory": "6g",
        # Compilation dominates the runtime on tiny tables, so disable the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from dictionaries, using the core warehouse schema by default."""
    return lambda rows, types=CORE_TYPES: spark.createDataFrame(
        made_up.to_arrow_table(rows, types), to_ddl(types)
    )


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the code paths for large datasets."""
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def given_tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "awkward", "empty"])
def tables(request):
    """Return a data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
