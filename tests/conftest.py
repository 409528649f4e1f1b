import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reachmart.session import build_session
from reachmart.sources.files import Folder
from reachmart.sources.warehouse import LOCAL, Environment, Warehouse, open_environment
from tests.support import make_edge_case_rows, write_feed_files, new_warehouse

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a test marked ``side_by_side`` concurrently, since a small Spark job uses few cores.

    All cases share the first case's fixtures, but each is still reported separately.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        shared_kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME] = pool.submit(
                        test_func, **shared_kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Test queries are too short for the optimising JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("reachmart tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_feed_files(
        tmp_path_factory.mktemp("awkward"), make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_feed_files(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sources(
    sample_source, large_source, awkward_source, empty_source
) -> dict[str, str]:
    return {
        "sample": sample_source,
        "large": large_source,
        "awkward": awkward_source,
        "empty": empty_source,
    }


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return new_warehouse(tmp_path)


@pytest.fixture
def environment(spark, warehouse) -> Environment:
    return open_environment(spark, LOCAL, warehouse)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a failure just before or after a table commit and expects it to raise."""
    original_create_text = Folder.create_text
    failure_points = {}

    def create_text_or_fail(folder: Folder, path: str, text: str) -> None:
        table_path = Path(folder.location)
        when = failure_points.get((str(table_path.parents[1]), table_path.name))
        if when != "before":
            original_create_text(folder, path, text)
        if when:
            raise RuntimeError("made-up stop")

    @contextmanager
    def inject_failure(
        warehouse: Warehouse, table_name: str, when: str = "before"
    ) -> Iterator[None]:
        failure_points[warehouse.location, table_name] = when
        with pytest.raises(Exception, match="made-up stop"):
            yield
        del failure_points[warehouse.location, table_name]

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
    return inject_failure


@pytest.fixture
def setting(spark):
    """Return a function that overrides a Spark session config for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str) -> None:
            if (previous_value := spark.conf.get(name, None)) is None:
                cleanup.callback(spark.conf.unset, name)
            else:
                cleanup.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def many_partitions(setting) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing so small data is planned like large data."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
