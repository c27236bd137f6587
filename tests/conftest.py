import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from serieslake.lake import Lake
from serieslake.session import build_session
from serieslake.sources.tables import Tables
from tests.awkward import make_edge_case_tables, write_tables
from tests.builders import get_physical_plan, rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a UTC offset and DST gaps; no result should depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Call-site capture and checksum files would add significant overhead to jobs this small.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_outside_settings(monkeypatch):
    """Unset `SERIESLAKE_*` environment variables to isolate tests from any real database or service."""
    for name in [name for name in os.environ if name.startswith("SERIESLAKE_")]:
        monkeypatch.delenv(name)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from rows keyed by table name."""
    return lambda **tables: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )


@pytest.fixture
def result_of(spark, make_tables):
    """Return a function that runs a query on rows keyed by table name and collects the sorted result."""
    return lambda query, **tables: rows(query(spark, make_tables(**tables).folder))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lago de séries"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    previous = {}

    def apply_settings(settings):
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_large_data(configure):
    """Disable auto-broadcast joins and partition coalescing so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in the test, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
