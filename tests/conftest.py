"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the generated datasets."""

import os
from contextlib import ExitStack

import pytest

from barloom.models.inputs import checkpoint_model_inputs
from barloom.operators.features import build_features
from barloom.plans.layout import Layout
from barloom.session import build_session, session_setting
from barloom.sources.tables import read_bars
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the generated 40-stock dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset covering many edge cases and return its path."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_rows(spark, awkward_dir):
    """Return checkpointed model inputs built from the edge-case dataset in `awkward_dir`."""
    return checkpoint_model_inputs(build_features(read_bars(spark, awkward_dir)))


@pytest.fixture
def out(tmp_path):
    return Layout(str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))
