"""Shared fixtures for the Spark session and source datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mostrador.session import CHECKPOINT_DIR, build_session
from mostrador.storage import Storage
from tests.made_up import generate_edge_case_rows, write_source


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "mostrador tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Tijuana",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset of a few thousand realistic sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a 10x sample, large enough for sketch estimates and model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with ties, nulls, duplicates, orphaned keys and boundary timestamps."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "published")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_load(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that fails the job after a table load has written its data files.

    The failure occurs just before the load commits, or just after if `once_loaded` is set.
    """

    @contextmanager
    def inject_failure(
        table: str, version: int = 1, once_loaded: bool = False
    ) -> Iterator[None]:
        original_create_text = Storage.create_text

        def create_or_fail(storage: Storage, path: str, text: str) -> None:
            should_fail = (
                Path(path).parents[1].name == table and int(Path(path).stem) == version
            )
            if once_loaded or not should_fail:
                original_create_text(storage, path, text)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Storage, "create_text", create_or_fail)
            yield

    return inject_failure
