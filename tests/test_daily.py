"""Tests comparing the daily update with a full rebuild, over several days and after a failure."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from barloom import cli
from barloom.operators.features import build_features
from barloom.operators.star import Star
from barloom.plans import incremental
from barloom.plans.daily import DailyUpdate
from barloom.schemas import TARGET
from barloom.sources.tables import read_star
from tests.comparing import assert_same_rows, fit_reference_model, collect_sorted_rows
from tests.made_up import (
    compound_log_returns,
    day,
    make_star_rows,
    update,
    write_data_folder,
)


@pytest.fixture
def job(spark, tmp_path, out):
    """Create a daily update job for two stocks with 60 bars each and one with none.

    The feed corrects one bar, appends bars to two stocks and includes one invalid update.
    """
    rng = np.random.default_rng(3)
    closes_a, closes_b, closes_new = (
        compound_log_returns(rng.normal(0, 0.02, length)) for length in (65, 60, 23)
    )
    updates = [
        *[
            update(day_index, 1, day_index, closes_a[day_index])
            for day_index in range(60, 65)
        ],
        *[
            update(100 + day_index, 3, day_index, close)
            for day_index, close in enumerate(closes_new)
        ],
        update(200, 1, 55, 48.0),
        update(201, 2, 60, -1.0),
    ]
    tables = make_star_rows({"A": closes_a[:60], "B": closes_b, "NEW": []}) | {
        "price_updates": updates
    }
    return DailyUpdate(spark, write_data_folder(tmp_path / "data", tables), out)


def assert_calls_match_merged_bars(job):
    input_star = read_star(job.spark, job.data_dir)
    rebuilt_df = build_features(Star(input_star.stocks, job.prices.read()).bars())
    assert_same_rows(job.featured.read(), rebuilt_df)
    train_pdf = build_features(input_star.bars(), drop_unlabelled=True).toPandas()
    new_pdf = rebuilt_df.where(f"ticker = 'NEW' OR trade_date > '{day(59)}'").toPandas()
    combined_pdf = pd.concat([train_pdf, new_pdf], ignore_index=True).rename(
        columns={TARGET: "label"}
    )
    expected = fit_reference_model(combined_pdf, combined_pdf.index < len(train_pdf))[
        len(train_pdf) :
    ]
    expected = expected.assign(label=expected.label.where(expected.next_return.notna()))
    assert_same_rows(job.calls.read(), expected, tolerance=1e-4)


def test_update_resumes_after_failure_and_is_idempotent(job, monkeypatch):
    command = ["update", "--data", job.data_dir, "--out", job.out.root]
    with monkeypatch.context() as failure_patch:
        failure_patch.setattr(incremental, "affected_bars", Mock(side_effect=OSError))
        assert cli.main(command) == 1
    assert job.calls.read().isEmpty()

    with monkeypatch.context() as resume_patch:
        resume_patch.setattr(
            incremental, "upsert_daily_prices", Mock(side_effect=AssertionError)
        )
        assert cli.main([*command, "--resume"]) == 0
    assert_calls_match_merged_bars(job)
    assert_same_rows(job.calls.read().toArrow(), job.execute())
    quarantine_df = job.spark.read.parquet(job.out.quarantine("rejected_updates"))
    assert collect_sorted_rows(quarantine_df, "update_id", "reject_reason") == [
        (201, "negative_or_zero_prices")
    ]
