import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import INPUT_TABLES, export_tables
from tillhouse.session import build_session
from tillhouse.tables import KEYED_LINES, RESENT_SHEET, SHEET, WORK
from tillhouse.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Sized to cache the generated code for all queries, since each runs against several datasets.
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "10000",
        # Disable checksum sidecar files, which double the time of every small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Use a time zone with DST gaps at midnight, which must not affect any result.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = generate_edge_case_tables(seed=1)
    tables |= {RESENT_SHEET: tables[SHEET], KEYED_LINES: tables[WORK]}
    return export_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return export_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in INPUT_TABLES}
    )
