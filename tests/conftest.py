import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from linernotes.session import get_session
from linernotes.sources import moves
from linernotes.sources.filesystem import FileSystem
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONFIG,
    SimulatedCrash,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = get_session(
        "linernotes tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Plan queries as for large inputs: no broadcast joins and multiple partitions per shuffle."""
    settings(LARGE_INPUT_CONFIG)


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that simulates a crash after a given number of commit renames.

    Exported files are moved using the fallback for file systems that Arrow cannot open, so those
    moves also count toward the limit.
    """
    original_rename = FileSystem.rename

    @contextmanager
    def crash_after(max_renames):
        attempts = count()

        def rename_or_crash(fs, source, target):
            if next(attempts) >= max_renames:
                raise SimulatedCrash
            original_rename(fs, source, target)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "rename", rename_or_crash)
            patch.setattr(moves, "_move_in_tasks", lambda *_: False)
            yield

    return crash_after


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def export_files(tmp_path_factory, awkward_data):
    """Write the edge-case `entity_lines` table as export files and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    for line in read_table_rows(awkward_data, "entity_lines"):
        path = export_dir / line["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    return str(export_dir)
