"""Tests that pipeline runs starting from cleaned bars match runs over a loaded star schema."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from barloom.errors import StageError
from barloom.operators.features import build_features
from barloom.plans.layout import Layout
from barloom.plans.runs import PipelineRun
from barloom.session import checkpoint
from barloom.sources.tables import read_table
from tests.made_up import (
    compound_log_returns,
    day,
    make_raw_bar,
    star,
    table,
    write_data_folder,
)

_RANDOM = np.random.default_rng(5)
CLOSES = {
    ticker: compound_log_returns(_RANDOM.normal(0, 0.02, length))
    for ticker, length in {"AAA": 80, "BBB": 50, "LONE": 1, "SHORT": 19}.items()
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write `CLOSES` as raw bars, plus one duplicate with a different close from a later file."""
    bars = [
        (ticker, *bar) for ticker, closes in CLOSES.items() for bar in enumerate(closes)
    ]
    raw_bars = [
        make_raw_bar(
            n,
            day_index,
            ticker=ticker,
            high="99",
            close=str(close),
            adj_close=str(close),
        )
        for n, (ticker, day_index, close) in enumerate(bars)
    ]
    tables = {
        "raw_bars": [*raw_bars, make_raw_bar(999, 30, "b_raw.csv")],
        "companies": [("AAA", 'Alpha, "the first"', "Mills", "Alpha")],
    }
    return write_data_folder(tmp_path_factory.mktemp("raw"), tables)


def test_downstream_stages_fail_when_cleaned_table_is_missing(
    spark, data_dir, tmp_path
):
    out = Layout(str(tmp_path))
    Path(out.progress).write_text("clean")
    with pytest.raises(StageError, match="'summary' failed: .*cleaned_bars is missing"):
        PipelineRun(spark, data_dir, out).execute(["summary", "features"])
