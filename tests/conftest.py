"""Shared Spark session and test data fixtures, and hooks for running tests concurrently."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from labelgraph.runtime import SESSION_SETTINGS
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables

# The tests plan many small queries, which run fastest with the C1 JIT and a preallocated heap.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -Xms4g -XX:MetaspaceSize=1g"
)

SHARED_FIXTURES = {
    "spark",
    "tiny_dir",
    "sample_dir",
    "large_dir",
    "awkward_dir",
    "empty_dir",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def _parameters(item):
    """Return the arguments from the test's `parametrize` marks, excluding fixture parameters."""
    argnames = (mark.args[0] for mark in item.iter_markers("parametrize"))
    names = (
        name
        for group in argnames
        for name in ([group] if isinstance(group, str) else group)
    )
    return {name: item.callspec.params[name] for name in names}


def _is_independent(item):
    """Return whether this is a `side_by_side` Spark test with no patching or config changes."""
    if (
        not item.get_closest_marker("side_by_side")
        or "settings" in item.function.__code__.co_names
    ):
        return False
    required_fixtures = set(inspect.signature(item.function).parameters) - set(
        _parameters(item)
    )
    return {"spark"} <= required_fixtures <= SHARED_FIXTURES | {"tmp_path", "out"}


@pytest.fixture(scope="module")
def finished_tests(request, tmp_path_factory):
    """Run the module's independent tests concurrently, since each mostly waits on Spark."""

    def build_kwargs(item):
        tmp_dir = tmp_path_factory.mktemp("test")
        overrides = {
            "tmp_path": tmp_dir,
            "out": str(tmp_dir / "out"),
            **_parameters(item),
        }
        names = inspect.signature(item.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in names
        }

    items = (item for item in request.session.items if item.module is request.module)
    test_kwargs = {item: build_kwargs(item) for item in filter(_is_independent, items)}
    with ThreadPoolExecutor(6) as pool:
        return {
            item: pool.submit(item.function, **kwargs)
            for item, kwargs in test_kwargs.items()
        }


def pytest_collection_modifyitems(items):
    for item in filter(_is_independent, items):
        item.fixturenames = [*item.fixturenames, "finished_tests"]


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test already run by `finished_tests`, re-raising any failure."""
    if not _is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["finished_tests"][pyfuncitem].result()
    return True
