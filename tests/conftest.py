import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from lagbook import Book, build_session
from lagbook.sources.files import Folder
from tests.books import WORKED_EXAMPLE, generate_edge_case_tables
from tests.support import write_book

_RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler or per-session
        # class loaders.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def splits(configure, capsys):
    """Return a check for whether AQE splits a skewed partition, with thresholds for small data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def uses_skew_join(df):
        df.collect()
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return uses_skew_join


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session with AQE and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="session")
def sample_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_book(spark, tmp_path_factory):
    """Return a factory that builds a book from the worked example with optional table overrides."""

    def build_book(**overrides):
        return Book(
            spark,
            write_book(tmp_path_factory.mktemp("book"), WORKED_EXAMPLE | overrides),
        )

    return build_book


@pytest.fixture(scope="module")
def stop_before_commit():
    """Fail the next write to a table path after writing its data but before its commit marker."""
    original_write_text = Folder.write_text
    paths_to_fail = set()

    def failing_write_text(folder, name, text=""):
        if folder.path in paths_to_fail:
            paths_to_fail.remove(folder.path)
            raise InterruptedError("stopped for the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", failing_write_text)
        yield lambda table_path: paths_to_fail.add(str(table_path))


def _can_run_concurrently(test):
    needs_isolation = {"configure", "capsys", "caplog"} & set(test.fixturenames)
    takes_request = "request" in inspect.signature(test.obj).parameters
    return (
        test.get_closest_marker("side_by_side")
        and not needs_isolation
        and not takes_request
    )


def _resolve_test_arguments(test, request):
    params = dict(test.callspec.params) if hasattr(test, "callspec") else {}
    params["tmp_path"] = request.getfixturevalue("tmp_path_factory").mktemp("test")
    arg_names = inspect.signature(test.obj).parameters
    return {
        name: params[name] if name in params else request.getfixturevalue(name)
        for name in arg_names
    }


@pytest.fixture(autouse=True)
def run_side_by_side(request):
    """Run all of a module's ``side_by_side`` tests in a thread pool when the first is reached.

    Small jobs are dominated by single-threaded query planning, so running them concurrently is much
    faster. The tests share all fixtures except ``tmp_path``, and each reports its own outcome.
    """
    if (
        _can_run_concurrently(request.node)
        and _RESULT_FUTURE_KEY not in request.node.stash
    ):
        tests = [
            t
            for t in request.session.items
            if t.module is request.module and _can_run_concurrently(t)
        ]
        with ThreadPoolExecutor(5) as pool:
            for test in tests:
                test.stash[_RESULT_FUTURE_KEY] = pool.submit(
                    test.obj, **_resolve_test_arguments(test, request)
                )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _RESULT_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_RESULT_FUTURE_KEY].result()
    return True
