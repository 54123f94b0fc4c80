import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables
from tickyard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": False,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so run the tests in a non-UTC zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the input directories: sample data at two scale factors, synthetic edge-case tables and empty tables."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "large": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run a function for each selected case of a test in a thread pool, since jobs on small data are mostly idle."""
    pool = ThreadPoolExecutor(4)

    def submit_cases(test, function) -> dict:
        cases = (
            item
            for item in request.session.items
            if getattr(item, "function", None) is test
        )
        return {
            case.name: pool.submit(function, **case.callspec.params) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that small inputs span many shuffle partitions, as large data would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 13,
        }
    )
