from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from tests.awkward import write_edge_case_extract
from tests.support import data_dir, ts
from vaultloom.session import build_session
from vaultloom.sources.tables import Table, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        cores=8,
        overrides={
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), ts("2024-04-30 12:00:00"))


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that injects and expects a failure just before the ``nth`` publish of ``table``."""

    @contextmanager
    def inject_failure(table: str, nth: int = 1) -> Iterator[None]:
        original_publish = Table.publish
        publish_calls = []
        lock = threading.Lock()

        def publish_or_fail(self, *args):
            with lock:
                publish_calls.append(self.spec.name)
                if self.spec.name == table and publish_calls.count(table) == nth:
                    raise RuntimeError("simulated stop")
            original_publish(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Table, "publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def written_rows(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to each table's ``write`` so that tests can inspect its query plan."""
    dfs_by_table, original_write = {}, Table.write

    def capture_and_write(self, df, **options):
        dfs_by_table[self.spec.name] = df
        return original_write(self, df, **options)

    monkeypatch.setattr(Table, "write", capture_and_write)
    return dfs_by_table


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sf0.001", "awkward"])
def extract_dir(request) -> str:
    """Parametrize a test over the smallest supplied extract and the synthetic edge-case extract."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_dir(request.param)
    )
