"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from civiclake.operators import lookups
from civiclake.session import get_session
from tests import awkward_data

SAMPLES = {"small": "sf0.001", "medium": "sf0.01"}


class DataFolders(dict):
    """Map dataset names to directories. Sample datasets are resolved lazily, on access."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
            )
        return f"{os.environ['TEST_DATA_DIR']}/{SAMPLES[name]}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = get_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of two sample datasets, an edge-case dataset and an empty dataset."""
    return DataFolders(
        awkward=awkward_data.write(tmp_path_factory.mktemp("awkward")),
        empty=awkward_data.write(tmp_path_factory.mktemp("empty"), requests=0),
    )


@pytest.fixture
def at_scale(monkeypatch):
    """Force the large-input code paths by disabling broadcasts and lowering hot-key thresholds."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookups, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(lookups, "HOT_KEY_TASK_SHARE", 0)


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
