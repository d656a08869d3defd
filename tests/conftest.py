"""Shared fixtures. Small Spark jobs leave most cores idle, so independent tests run in parallel."""

import inspect
import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from newstone.session import build_session
from newstone.sources.inputs import Locations
from newstone.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, at, write_inputs

# Tests run many small jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
# Tests that request any other fixture, such as output capture or patching, run serially.
SHAREABLE_FIXTURES = {
    "spark",
    "sample_dir",
    "awkward_dir",
    "blank_dir",
    "data_dir",
    "inputs",
    "altered",
    "output_dir",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Two weeks of generated news with realistic data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(inputs) -> str:
    return inputs(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def blank_dir(inputs) -> str:
    """News in which every nullable column is null."""
    day = at("2024-01-02")
    return inputs(news=[{"partition_date": day.date(), "loaded_at": day}] * 3)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def inputs(tmp_path_factory) -> Callable[..., str]:
    """Factory that writes the given tables, and defaults for the rest, to a new directory."""
    base_dir = tmp_path_factory.mktemp("inputs")
    return lambda **tables: write_inputs(Path(tempfile.mkdtemp(dir=base_dir)), **tables)


@pytest.fixture(scope="session")
def altered(sample_dir, inputs) -> Callable[..., Locations]:
    """Factory that returns the sample data with per-row overrides applied to one table."""

    def override_table(table: str, get_overrides: Callable[[dict], dict]) -> Locations:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        folder = inputs(**{table: [row | get_overrides(row) for row in rows]})
        return Locations(sample_dir, {table: f"{folder}/{table}.parquet"})

    return override_table


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_while_publishing() -> AbstractContextManager:
    """Simulate a crash mid-commit, after deleting old partitions but before adding new ones."""

    def drop_partitions_and_crash(table: Table) -> None:
        staging_dir = table.path / "_journal/staged"
        if (staging_dir / "_ready").exists():
            staged_df = table.spark.read.parquet(str(staging_dir))
            partitions_to_drop = {
                row[table.spec.partition_by[0]] for row in staged_df.collect()
            }
            table.replace_partitions(staged_df.limit(0), covering=partitions_to_drop)
            raise SimulatedCrash

    return mock.patch.object(Table, "recover", drop_partitions_and_crash)


@pytest.fixture(scope="session")
def overlapping(
    request, spark, tmp_path_factory
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit all selected tests that can run concurrently to a thread pool."""

    def resolve_argument(item: pytest.Function, name: str):
        if name == "output_dir":
            return str(tmp_path_factory.mktemp("job") / "output")
        if name == "data_dir":
            return request.getfixturevalue(f"{_get_parameters(item)[name]}_dir")
        return (
            _get_parameters(item)[name]
            if name not in SHAREABLE_FIXTURES
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        item: pool.submit(
            item.function,
            *[resolve_argument(item, name) for name in _get_argument_names(item)],
        )
        for item in request.session.items
        if "overlapping" in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    for item in items:
        fixtures = set(_get_argument_names(item)) - set(_get_parameters(item))
        can_run_concurrently = {
            "spark"
        } <= fixtures <= SHAREABLE_FIXTURES and not _patches_global_state(item)
        if Path(__file__).parent in item.path.parents and can_run_concurrently:
            item.fixturenames = [*item.fixturenames, "overlapping"]
    items.sort(key=lambda item: "overlapping" not in item.fixturenames)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report a concurrent test's result from the thread pool instead of running it again."""
    if "overlapping" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["overlapping"][pyfuncitem].result()
    return True


def _patches_global_state(item: pytest.Function) -> bool:
    """Return whether a test applies a process-wide patch that would leak into concurrent tests."""
    return "mock.patch" in inspect.getsource(item.function)


def _get_argument_names(item: pytest.Function) -> list[str]:
    return list(inspect.signature(item.function).parameters)


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}
