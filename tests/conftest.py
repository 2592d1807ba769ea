import inspect
import os
import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from rillwork.scratch import scratch_scope
from rillwork.session import build_session

pytest.register_assert_rewrite("tests.support")
# Pickle test-defined functions by value so they ship with their tasks, like the library's own functions.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SETTINGS = {
    # Tests are short, so the optimising JIT compiler would only compete with them for CPU.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "6g",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_CASES = min(6, os.cpu_count() or 1)
CONCURRENCY_SAFE_FIXTURES = {"recorded", "tmp_path", "tmp_path_factory"}
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("rillwork-tests", "local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(autouse=True)
def scratch_per_test(request: pytest.FixtureRequest) -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that keys with only a few rows are split into blocks like hot keys."""
    monkeypatch.setattr("rillwork.operators.ordered.MIN_BLOCK_ROWS", 2)
    monkeypatch.setattr("rillwork.operators.ordered.SHARE_WORTH_CUTTING", 0)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run tests marked `side_by_side` concurrently, since a single test leaves most cores idle.

    The first such test runs all marked tests in its module that use the same fixtures, ignoring
    `CONCURRENCY_SAFE_FIXTURES`. Each test then reports its own outcome.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        marked_items = (
            item
            for item in pyfuncitem.session.items
            if item.get_closest_marker("side_by_side")
        )
        cases = [
            item
            for item in marked_items
            if _fixture_group_key(item) == _fixture_group_key(pyfuncitem)
        ]
        names = set(pyfuncitem.fixturenames).union(
            *(CONCURRENCY_SAFE_FIXTURES & set(case.fixturenames) for case in cases)
        )
        fixtures = {
            name: pyfuncitem.funcargs["request"].getfixturevalue(name) for name in names
        }
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for index, case in enumerate(cases):
                case.stash[OUTCOME_KEY] = pool.submit(_run_case, case, fixtures, index)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def _get_parameters(case: pytest.Function) -> dict:
    return case.callspec.params if hasattr(case, "callspec") else {}


def _fixture_group_key(case: pytest.Function) -> tuple:
    return (
        case.module,
        set(case.fixturenames) - set(_get_parameters(case)) - CONCURRENCY_SAFE_FIXTURES,
    )


def _run_case(case: pytest.Function, fixtures: dict, number: int) -> None:
    """Run a test case with its own SparkSession and temporary directory. All other fixtures are shared."""
    kwargs = {
        **fixtures,
        **_get_parameters(case),
        "spark": fixtures["spark"].newSession(),
    }
    if "tmp_path" in kwargs:
        kwargs["tmp_path"] /= str(number)
        kwargs["tmp_path"].mkdir()
    with scratch_scope():
        case.function(
            **{
                name: kwargs[name]
                for name in inspect.signature(case.function).parameters
            }
        )
