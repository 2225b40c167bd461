"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os
import sys
import time
from contextlib import contextmanager
from pathlib import Path

import pytest

from orderstrata.queries.snapshot import create_temporary_environment
from orderstrata.session import build_session
from orderstrata.sources.tables import Table
from orderstrata.sources.versions import Versions


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with a time zone far from UTC to catch time-zone-dependent results."""
    # Collected timestamps are in the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which do not benefit from the JVM's optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def dev(spark):
    """Return an empty, bootstrapped environment."""
    return create_temporary_environment(spark)


@pytest.fixture
def monthly_dev(spark):
    """Return an empty, bootstrapped environment whose layers are partitioned by month."""
    return create_temporary_environment(spark, by_month=True)


@pytest.fixture
def forget(spark):
    """Return a function that simulates a restart by dropping catalog entries but keeping files."""

    def drop_catalog_entries(namespace):
        for entry in spark.catalog.listTables(namespace):
            object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} {namespace}.{entry.name}")

    return drop_catalog_entries


@pytest.fixture
def outage(monkeypatch):
    """Return a context manager that fails a table's marker and catalog calls after N steps."""

    @contextmanager
    def simulate_outage(table_name, after_steps):
        remaining_steps = iter(range(after_steps))

        def inject_failure(method):
            def wrapper(instance, *args, **kwargs):
                if (
                    instance.folder.endswith(f"/{table_name}")
                    and next(remaining_steps, None) is None
                ):
                    raise ConnectionError("outage staged by the test")
                method(instance, *args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "_execute", inject_failure(Table._execute))
            patch.setattr(Versions, "mark", inject_failure(Versions.mark))
            yield

    return simulate_outage


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides session settings until the test ends."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
