"""Test that the sequence model does not shuffle its wide state vectors, using synthetic prices."""

import numpy as np
from pyspark.sql import functions as F
from barloom.models.sequence import sequence_direction_model
from barloom.operators.features import chronological_split
from tests.comparing import assert_same_rows
from tests.made_up import star
from tests.measuring import shuffled


def test_state_vectors_are_not_shuffled(spark):
    closes = np.random.default_rng(0).uniform(10, 11, (10, 300))
    units = 32
    bars = star(
        spark, {f"T{n}": series.tolist() for n, series in enumerate(closes)}
    ).bars()
    with shuffled(spark) as shuffle_metrics:
        assert len(sequence_direction_model(bars, units).toArrow()) == 570
    assert shuffle_metrics["bytes"] < closes.nbytes * units


def test_split_with_counted_predicate_matches_prefiltered_split(awkward_rows):
    df = awkward_rows.drop("split")
    predicate = F.dayofmonth("trade_date") % 3 > 0
    actual_df = chronological_split(df, counted=predicate).filter(predicate)
    assert_same_rows(actual_df, chronological_split(df.filter(predicate)))
