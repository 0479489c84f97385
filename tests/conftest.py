import os

import pytest

from tallyleaf.runtime import build_session
from tests.tables import copy_tables, write_skewed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with 300 labelled forms."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with 3,000 labelled forms, enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset with injected key skew, duplicates, missing values and edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_skewed_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def wide_dir(awkward_dir, tmp_path_factory) -> str:
    """The skewed dataset with 2,600 test children, each with a unique synthetic facility type."""

    def increase_cardinality(rows: list[dict]) -> list[dict]:
        return [
            row | {"child_id": f"{row['child_id']}-{i}", "facility_type": f"type {i}"}
            for i, row in enumerate(rows * 20)
        ]

    return copy_tables(
        awkward_dir, tmp_path_factory.mktemp("wide"), child_test=increase_cardinality
    )


@pytest.fixture
def session_conf(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(session_conf):
    """Disable AQE coalescing so small tables span multiple partitions, as large ones would."""
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
