"""Spark session and snapshot fixtures shared by all tests."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from catalogsift import Catalog, build_session
from tests.snapshots import SHOP, generate_edge_case_tables, write_snapshot

pytest.register_assert_rewrite("tests.comparing")

# Tests that use only these fixtures do no patching or output capture, so they can run concurrently.
SHAREABLE_FIXTURES = {
    "spark",
    "data_folder",
    "snapshot_of",
    "catalog_of",
    "shop",
    "awkward",
    "tmp_path",
}
RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit on small test data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def metered(spark):
    """Return a session with all reads counted and no read-ahead. Tests using it run serially."""
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", "512")
    return session


@pytest.fixture(scope="session")
def data_folder():
    """Return the folder containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot_of(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a new snapshot, leaving the rest empty."""
    return lambda **tables: write_snapshot(tmp_path_factory.mktemp("snapshot"), tables)


@pytest.fixture(scope="session")
def catalog_of(spark, snapshot_of):
    return lambda **tables: Catalog.from_folder(spark, snapshot_of(**tables))


@pytest.fixture(scope="session")
def shop(catalog_of):
    return catalog_of(**SHOP)


@pytest.fixture(scope="session")
def awkward(snapshot_of):
    return snapshot_of(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def together(request, finished_cases):
    """Run a function concurrently for all of a test's parameter sets and return this case's result.

    Small jobs leave most cores idle, so this makes the suite several times faster.
    """

    def get_result(func):
        if request.node.nodeid not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    finished_cases[case.nodeid] = pool.submit(
                        func, **case.callspec.params
                    )
        return finished_cases[request.node.nodeid].result()

    return get_result


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all independent Spark tests concurrently when pytest reaches the first one."""
    if not is_independent(pyfuncitem):
        return None
    if RESULT_FUTURE_KEY not in pyfuncitem.stash:
        request = pyfuncitem.funcargs["request"]
        with ThreadPoolExecutor(6) as pool:
            for case in filter(is_independent, request.session.items):
                fixtures = {
                    name: get_fixture_value(request, name)
                    for name in get_fixture_names(case)
                }
                case.stash[RESULT_FUTURE_KEY] = pool.submit(
                    case.function, **fixtures, **get_test_parameters(case)
                )
    pyfuncitem.stash[RESULT_FUTURE_KEY].result()
    return True


def is_independent(case):
    fixtures = case.fixturenames
    return (
        "spark" in fixtures
        and "monkeypatch" not in fixtures
        and get_fixture_names(case) <= SHAREABLE_FIXTURES
    )


def get_test_parameters(case):
    return case.callspec.params if case.get_closest_marker("parametrize") else {}


def get_fixture_names(case):
    return set(signature(case.function).parameters) - set(get_test_parameters(case))


def get_fixture_value(request, name):
    if name == "tmp_path":
        return request.getfixturevalue("tmp_path_factory").mktemp("case")
    return request.getfixturevalue(name)
