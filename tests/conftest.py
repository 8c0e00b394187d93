"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from earshot.session import build_session
from earshot.sources.files import Folder
from tests.awkward import write_edge_case_snapshot
from tests.shuffles import Shuffle, find_shuffles


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with DST, to catch time-zone-dependent results."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny queries, so per-query overhead dominates runtime.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample snapshot of about 150 listeners."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case snapshot with ties, boundary timestamps, nulls and malformed data."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def paths(tmp_path) -> SimpleNamespace:
    """Return temporary paths that do not exist yet."""
    names = ("source", "target", "quarantine", "checkpoint", "other")
    return SimpleNamespace(**{name: str(tmp_path / name) for name in names})


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[Shuffle]:
    """Record the shuffles in the query plan of every DataFrame the test writes to files."""
    recorded_shuffles = []

    def spy_on(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
            recorded_shuffles.extend(find_shuffles(writer._df))
            write(writer, *args, **options)

        return record_and_write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_shuffles


@pytest.fixture
def with_stops(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Retry a job until it succeeds, failing each commit once after its files are written."""

    def run(job: Callable):
        original_touch, failed_paths = Folder.touch, set()

        def fail_first_touch(table: Folder, marker: str) -> None:
            if table.path not in failed_paths:
                failed_paths.add(table.path)
                raise RuntimeError("stopped for the test")
            original_touch(table, marker)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", fail_first_touch)
            while True:
                try:
                    result = job()
                except Exception as error:
                    if "stopped for the test" not in str(error):
                        raise
                else:
                    assert failed_paths, "the job never committed"
                    return result

    return run
