"""Tests comparing logistic, ridge and PCA fits with dense, one-hot encoded NumPy solutions."""

import numpy as np
import pandas as pd
import pytest
from barloom.models import inputs
from barloom.operators.features import is_train
from barloom.queries.models import score_latest_bars
from tests.comparing import assert_same_rows, fit_reference_model


@pytest.fixture(scope="module")
def frame(awkward_rows):
    return awkward_rows.toPandas()


def test_saved_model_scores_latest_bars_without_training_on_them(
    spark, awkward_dir, frame
):
    train_mask = frame.next_return.notna()
    expected = fit_reference_model(frame, train_mask)[~train_mask]
    assert_same_rows(score_latest_bars(spark, awkward_dir), expected, tolerance=1e-5)


def test_design_matrix_is_null_without_training_rows(awkward_rows):
    design_pdf = inputs.design_matrix(awkward_rows.where(~is_train())).toPandas()
    assert len(design_pdf) and design_pdf.filter(like="z_").isna().all(axis=None)
