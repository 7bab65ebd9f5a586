import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from legwork.session import (
    LARGE_GROUP_SIZE,
    HAND_SIZE,
    HOT_KEY_ROWS,
    NAMES_PER_ID,
    build_session,
)
from tests.odd_tables import write_edge_case_tables

MAX_CONCURRENT_TESTS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "legwork tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "5g",
            # The test tables are too small to justify the overhead of the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def skew_spark(spark):
    """Return a session with thresholds low enough that small tables trigger the hot-key and large-group code paths."""
    session = spark.newSession()
    for threshold, value in [
        (HOT_KEY_ROWS, 1),
        (HAND_SIZE, 6),
        (LARGE_GROUP_SIZE, 12),
        (NAMES_PER_ID, 1),
    ]:
        session.conf.set(threshold.setting, value)
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", autouse=True)
def outcomes(request, tmp_path_factory):
    """Run a module's ``side_by_side`` tests in a thread pool, since one job on a small table leaves most cores idle.

    These tests may use parameters, session fixtures and ``tmp_path``, and must not modify a shared session.
    """

    def resolve_arg(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        yield {
            item: pool.submit(
                item.obj,
                *[
                    resolve_arg(item, name)
                    for name in inspect.signature(item.obj).parameters
                ],
            )
            for item in request.session.items
            if item.module is request.module and item.get_closest_marker("side_by_side")
        }
        pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """If ``outcomes`` already submitted this test, wait for its result instead of running it again."""
    future = pyfuncitem.funcargs["outcomes"].get(pyfuncitem)
    if future is None:
        return None
    future.result()
    return True
