"""Shared Spark session and test data fixtures, and support for the ``overlapping`` marker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from featuretide import build_session
from featuretide.sources.schemas import TABLE_SCHEMAS
from tests.awkward import EDGE_CASE_TABLES
from tests.rows import write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A fractional-hour UTC offset exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # Tiny inputs run faster on a small heap and without the optimizing JIT compiler.
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=400m "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
    # The default manager spawns several shell commands for each local checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("tests", "local[*]", {**TEST_SETTINGS, **checkpoint_conf})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write each edge-case table across three files, none of which is in log order."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for part in range(3):
        write_tables(
            data_dir,
            **{name: rows[::-1][part::3] for name, rows in EDGE_CASE_TABLES.items()},
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset with empty logs, populating only the static tables."""
    static_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("default_categories", "search_terms")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(TABLE_SCHEMAS, []), **static_tables},
    )


@pytest.fixture(scope="session")
def folders(small_data, medium_data, awkward_data, empty_data) -> dict[str, str]:
    return dict(
        small=small_data, medium=medium_data, awkward=awkward_data, empty=empty_data
    )


@pytest.fixture(scope="module", autouse=True)
def start_overlapping_tests(request, tmp_path_factory) -> Iterator[None]:
    """Run a module's ``overlapping`` tests concurrently, as serial runs leave most cores idle."""

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(max_workers=min(5, os.cpu_count()))
    for test in request.session.items:
        if test.path == request.path and test.get_closest_marker("overlapping"):
            arguments = [
                resolve_argument(test, name)
                for name in signature(test.function).parameters
            ]
            test.stash[OUTCOME] = pool.submit(test.function, *arguments)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report a concurrent test's result, or wait for all concurrent tests before a serial test."""
    if OUTCOME in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME].result()
        return True
    wait(
        [
            test.stash[OUTCOME]
            for test in pyfuncitem.session.items
            if OUTCOME in test.stash
        ]
    )
    return None
