from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelmill.session import get_local_session
from funnelmill.settings import overridden
from funnelmill.sources.files import Location
from funnelmill.sources.layout import DataRoot
from tests import odd_tables
from tests.helpers import get_path_from_env
from tests.scenarios import LOW_THRESHOLD_CONF, run_query

MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def checkpoint_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def spark(checkpoint_dir):
    session = get_local_session(
        cores=8, settings={"spark.checkpoint.dir": checkpoint_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def root(spark, tmp_path):
    return DataRoot(spark, str(tmp_path))


@pytest.fixture(scope="session")
def shop_dir():
    return str(get_path_from_env("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def larger_shop_dir():
    return str(get_path_from_env("TEST_DATA_DIR") / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Submit the query of every selected test in the module that uses the ``outcome`` fixture."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (query, scenario): pool.submit(
                run_query,
                spark,
                query,
                scenario,
                request.getfixturevalue(scenario.tables_fixture),
            )
            for query, scenario in dict.fromkeys(
                test.callspec.params["outcome"] for test in tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, running_queries):
    return running_queries[request.param].result()


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["usual routes", "routes for huge data"])
def either_route(request):
    if request.param != "usual routes":
        request.getfixturevalue("as_if_huge")
