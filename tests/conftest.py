import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from boardpress.session import build_session
from boardpress.sources import large_files
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_warehouse

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "boardpress-tests",
        # Use all cores and retry failed tasks once, to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset with DST to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def chunks_of(monkeypatch):
    """Return a function that overrides the chunk size, so small files exercise the large-file code path."""

    def set_chunk_size(size):
        monkeypatch.setattr(large_files, "CHUNK_BYTES", size)
        return size

    return set_chunk_size


def _generated_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the warehouses sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def generated_dir():
    """Path to a warehouse of realistic synthetic data."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to a synthetic warehouse large enough to evaluate estimates and models."""
    return _generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a small warehouse of handwritten edge cases."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a warehouse of empty tables."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))
