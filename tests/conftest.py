"""Shared pytest fixtures for the Spark session and test snapshots."""

import os
import threading
from pathlib import Path

import pytest

from shelfmark.queries.snapshot import Snapshot
from shelfmark.runtime import build_session
from shelfmark.storage.catalog import Catalog
from tests.brute_force import SnapshotTables
from tests.handmade import write_handmade_snapshot

# Folders under TEST_DATA_DIR; `handmade` is the small edge-case snapshot generated by the tests.
SNAPSHOTS = os.environ.get("TEST_SNAPSHOTS", "handmade,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def handmade_folder(tmp_path_factory):
    return write_handmade_snapshot(tmp_path_factory.mktemp("handmade"))


@pytest.fixture(scope="session", params=SNAPSHOTS)
def folder(request, handmade_folder):
    if request.param == "handmade":
        return handmade_folder
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def large_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tables(folder):
    return SnapshotTables(folder)


@pytest.fixture
def handmade(spark, handmade_folder):
    return Snapshot(spark, handmade_folder)


@pytest.fixture
def catalog(handmade, tmp_path):
    """Return a catalog seeded with the handmade snapshot's rows."""
    return handmade.catalog(str(tmp_path / "catalog"))


@pytest.fixture
def empty_catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "empty catalog"))


@pytest.fixture
def configure(spark):
    """Override `spark.sql.*` settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(
                f"spark.sql.{name}", spark.conf.get(f"spark.sql.{name}", None)
            )
            spark.conf.set(f"spark.sql.{name}", value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output every few seconds."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def remove_shuffle_output():
        while not stop_event.wait(3):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
