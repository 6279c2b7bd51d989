import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from meterbook.cli import discover_queries
from meterbook.operators.crowding import GROUP_LIMIT_SETTING
from meterbook.session import session_settings, start_session
from meterbook.storage.locations import Location
from tests.untidy import write_dirty_copy


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = start_session(
        "meterbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untidy_dir(sample_root, tmp_path_factory) -> str:
    """Create a copy of the mid-sized sample tables with nulls, duplicates and edge cases added."""
    return write_dirty_copy(sample_root / "sf0.01", tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Map each collected test's ``query_name`` to a future for its result on the dirty data.

    At this scale one query cannot saturate the cores, so the queries run concurrently with the
    other tests, in a separate Spark session isolated from those tests' config changes.
    """
    tests = [
        item for item in request.session.items if "query_name" in item.fixturenames
    ]
    data_dir = request.getfixturevalue("untidy_dir") if tests else None
    session = spark.newSession()
    queries = discover_queries()
    pool = ThreadPoolExecutor(2)

    def run_query(name):
        return queries[name](session, data_dir).toArrow()

    query_names = [test.callspec.params["query_name"] for test in tests]
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "out")


@pytest.fixture(params=["ordinary", "crowded"])
def any_group_size(request, spark):
    """Run a test twice, the second time treating groups of more than eight rows as skewed."""
    with session_settings(
        spark, {GROUP_LIMIT_SETTING: "8"} if request.param == "crowded" else {}
    ):
        yield
