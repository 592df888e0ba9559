"""A recurrent direction model: an echo state network (Jaeger, 2001).

A fixed random reservoir processes each stock's bars in order, starting from the first, so its
state after a bar summarises the history so far. Only the readout layer is trained, as a pooled
logistic regression, so the fit is convex and takes a few passes.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import ordered_ticker_window, previous
from barloom.models.logistic import logistic_regression
from barloom.operators.features import (
    chronological_split,
    has_missing_features,
    with_features,
)
from barloom.operators.series import apply_per_stock
from barloom.schemas import STOCK_COLUMNS, TARGET
from barloom.session import checkpoint

# The reservoir is a ring in which each unit feeds its state to the next with this weight, so a
# bar's influence decays over many steps.
_SPECTRAL_RADIUS = 0.9
# The reservoir's input signals and the scaling factor for each.
_INPUT_SCALING = {"move": 0.3, "activity": 0.05, "close_in_range": 0.05}


def _with_signals(bars: DataFrame) -> DataFrame:
    """Add input signals in [-1, 1] that have no look-ahead and are independent of price level."""
    log_return = F.log(F.col("adjusted_close") / previous("adjusted_close"))
    mean_abs_return = F.avg(F.abs("change")).over(ordered_ticker_window())
    log_volume = F.log1p(F.abs(F.col("volume").cast("double")))
    low = F.col("low_price")
    high = F.col("high_price")
    signals = {
        "move": F.tanh(F.try_divide("change", 2 * mean_abs_return)),
        "activity": F.tanh(
            log_volume - F.avg(log_volume).over(ordered_ticker_window())
        ),
        "close_in_range": 2 * F.try_divide(F.col("close_price") - low, high - low) - 1,
    }
    return (
        bars.withColumn("change", log_return)
        .withColumns(signals)
        .fillna(0.0, list(signals))
    )


def sequence_direction_model(
    bars: DataFrame, units: int = 32, seed: int = 42
) -> DataFrame:
    """Predict the same test rows as the other direction models, from each stock's full history."""
    signs = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (len(_INPUT_SCALING), units)
    )
    input_weights = signs * np.array(list(_INPUT_SCALING.values()))[:, None]
    predecessors = np.roll(np.arange(units), 1)

    def compute_states(series: Mapping[str, np.ndarray]) -> list[np.ndarray]:
        states = (
            np.column_stack([series[name] for name in _INPUT_SCALING]) @ input_weights
        )
        state = np.zeros(units)
        for step_input in states:
            state = np.tanh(
                step_input + _SPECTRAL_RADIUS * state[predecessors], out=step_input
            )
        return list(states.T)

    labelled = with_features(bars).withColumns(
        {"label": F.col(TARGET), "is_featured": ~has_missing_features()}
    )
    state_cols = [f"state_{unit}" for unit in range(units)]
    # State rows are wide, so assign the train/test split first and fit without shuffling them.
    states = apply_per_stock(
        chronological_split(_with_signals(labelled), counted=F.col("is_featured")),
        compute_states,
        reads=list(_INPUT_SCALING),
        adds=state_cols,
        keep=[
            *STOCK_COLUMNS,
            "trade_date",
            "label",
            "is_featured",
            "split",
            *_INPUT_SCALING,
        ],
    )
    features = checkpoint(states.filter("is_featured"))
    return logistic_regression(features, [*_INPUT_SCALING, *state_cols], in_runs=True)
