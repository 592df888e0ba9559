"""Evaluation metrics for direction forecasts. Class 1, an up day, is the positive class.

`forecasts` is any table with `model`, `label`, `prediction` and `score`, so built-in and logged
external models are evaluated the same way in one job. Rows without a valid value are ignored.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import is_finite, ratio_or_zero, round_half_even
from barloom.functions.reshape import as_rows
from barloom.functions.statistics import has_multiple_values
from barloom.functions.text import display_name
from barloom.operators.joins import with_group_aggregates
from barloom.operators.lookups import UNKNOWN_SECTOR
from barloom.operators.ordering import with_running_totals

METRICS = ("accuracy", "precision", "recall", "f1")
DECIMALS = 4

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    forecasts: DataFrame, by: Sequence[Column | str] = ("model",)
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group. Supports streaming DataFrames."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return (
        forecasts.filter(label.isin(0, 1) & prediction.isin(0, 1))
        .groupBy(*by)
        .agg(*cells)
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions for a row of `confusion_counts`."""
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    return (tp + tn) / (tp + fp + fn + tn)


def _class_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 for one class."""
    return [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    ]


def binary_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute each model's forecast count, accuracy, and class 1 precision, recall and F1."""
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    scores = zip(METRICS, [accuracy(), *_class_metrics(tp, fp, fn)], strict=True)
    return confusion_counts(forecasts).select(
        "model",
        (tp + fp + fn + tn).alias("forecasts"),
        *[round_half_even(score, DECIMALS).alias(name) for name, score in scores],
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric, for use in bar charts."""
    return metrics.unpivot("model", list(METRICS), "metric", "score")


def confusion_matrix(forecasts: DataFrame) -> DataFrame:
    """Return two rows per model, one for each actual direction, including zero counts."""
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    rows = [("actual_down", tn, fp), ("actual_up", fn, tp)]
    output_cols = ("actual", "predicted_down", "predicted_up")
    return confusion_counts(forecasts).select("model", as_rows(output_cols, rows))


def classification_report(forecasts: DataFrame) -> DataFrame:
    """Return five rows per model: each class, accuracy, and the macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    down_metrics = _class_metrics(tn, fn, fp)
    up_metrics = _class_metrics(tp, fp, fn)
    num_down, num_up = tn + fp, tp + fn
    total = num_down + num_up
    metric_pairs = list(zip(down_metrics, up_metrics, strict=True))
    rows = [
        ("down", *down_metrics, num_down),
        ("up", *up_metrics, num_up),
        ("accuracy", *[accuracy()] * 4),
        ("macro avg", *[(d + u) / 2 for d, u in metric_pairs], total),
        (
            "weighted avg",
            *[(d * num_down + u * num_up) / total for d, u in metric_pairs],
            total,
        ),
    ]
    metric_cols = ("precision", "recall", "f1_score", "support")
    report = confusion_counts(forecasts).select(
        "model", as_rows(("row_label", *metric_cols), rows)
    )
    return report.withColumns(
        {name: round_half_even(name, DECIMALS) for name in metric_cols}
    )


def accuracy_by_sector(forecasts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compare accuracy with the majority-class baseline per model, sector and month.

    Forecasts are pre-aggregated per stock so that a stock with many forecasts cannot skew the join.
    """
    month = F.trunc("trade_date", "month").alias("month")
    sector_counts = (
        confusion_counts(forecasts, ["model", "stock_id", month])
        .join(stocks.select("stock_id", "sector"), "stock_id", "left")
        .fillna({"sector": UNKNOWN_SECTOR})
        .groupBy("model", "sector", "month")
        .agg(*[F.sum(cell).alias(cell) for cell in _CONFUSION_CELLS])
    )
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    total = tp + fp + fn + tn
    majority_count = F.greatest(tp + fn, tn + fp)
    return sector_counts.select(
        "model",
        "sector",
        "month",
        total.alias("forecasts"),
        accuracy().alias("accuracy"),
        (majority_count / total).alias("majority_share"),
        (tp + tn > majority_count).alias("beats_majority"),
    )


def weekly_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per model and week, with weeks starting on Monday.

    Supports streaming DataFrames.
    """
    week_start = F.date_sub("trade_date", F.weekday("trade_date")).alias("week_start")
    return confusion_counts(forecasts, ["model", week_start]).withColumn(
        "accuracy", accuracy()
    )


def _filter_valid_scores(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.col("label").isin(0, 1) & is_finite("score"))


def _class_counts() -> list[Column]:
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def _cumulative_class_counts(forecasts: DataFrame, by: str) -> DataFrame:
    """Count each class per group and distinct score, with running totals by descending score.

    The scores may be skewed towards one model, so the totals run across all groups in balanced
    range partitions. Callers must subtract the offset contributed by preceding groups.
    """
    counts = _filter_valid_scores(forecasts).groupBy(by, "score").agg(*_class_counts())
    order = [F.col(by), F.desc("score")]
    return with_running_totals(
        counts, order, points=F.lit(1), hits="positives", alarms="negatives"
    )


def roc_curve(forecasts: DataFrame) -> DataFrame:
    """Compute each model's FPR and TPR at every distinct score, starting from the origin."""
    thresholds = with_group_aggregates(
        _cumulative_class_counts(forecasts, "model"),
        ["model"],
        spread_by="points",
        all_positives=F.sum("positives"),
        all_negatives=F.sum("negatives"),
        earlier_points=F.min("points") - 1,
        earlier_hits=F.min(F.col("hits") - F.col("positives")),
        earlier_alarms=F.min(F.col("alarms") - F.col("negatives")),
    )
    model_totals = {
        name: F.col(name) - F.col(f"earlier_{name}")
        for name in ("points", "hits", "alarms")
    }
    point_numbers = F.when(model_totals["points"] == 1, F.lit([0, 1])).otherwise(
        F.array(model_totals["points"])
    )
    is_origin = F.col("point_no") == 0
    return thresholds.withColumn("point_no", F.explode(point_numbers)).select(
        "model",
        "point_no",
        F.when(~is_origin, F.col("score")).alias("threshold"),
        F.try_divide(
            F.when(is_origin, 0).otherwise(model_totals["alarms"]), "all_negatives"
        ).alias("fpr"),
        F.try_divide(
            F.when(is_origin, 0).otherwise(model_totals["hits"]), "all_positives"
        ).alias("tpr"),
    )


def roc_area(forecasts: DataFrame, by: str = "model") -> DataFrame:
    """Compute class counts and the exact, unrounded `auc` per group (null if a class is absent)."""
    # A pair scores 2 if the positive ranks higher and 1 on a tie. Decimal arithmetic keeps the
    # subtraction of the preceding groups' offset exact, regardless of their row count.
    positives = F.col("positives")
    negatives = F.col("negatives")
    decimal_negatives = negatives.cast("decimal(18,0)")
    pair_score = F.sum(decimal_negatives * (2 * F.col("hits") - positives))
    offset = F.sum(decimal_negatives) * (2 * F.min(F.col("hits") - positives))
    max_pair_score = 2.0 * F.sum(positives) * F.sum(negatives)
    return (
        _cumulative_class_counts(forecasts, by)
        .groupBy(by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide((pair_score - offset).cast("double"), max_pair_score).alias(
                "auc"
            ),
        )
    )


def roc_auc(forecasts: DataFrame) -> DataFrame:
    """Return each model's exact ROC AUC, rounded, with a display name for the chart legend."""
    return roc_area(forecasts).select(
        "model",
        display_name("model").alias("display_name"),
        "positives",
        "negatives",
        round_half_even("auc", DECIMALS).alias("auc"),
    )


def approx_monthly_auc(forecasts: DataFrame, steps: int = 400) -> DataFrame:
    """Estimate ROC AUC per model and month from sketches, in one pass without sorting the scores.

    Each class is represented by `steps` evenly spaced quantiles of its scores. This shifts its
    CDF by at most 0.6/`steps`, so the AUC error is at most 1.2/`steps`.
    """
    group_cols = ["model", "month"]
    midpoints = F.lit((np.arange(steps) + 0.5) / steps)
    sketches = (
        _filter_valid_scores(forecasts)
        .groupBy("model", F.trunc("trade_date", "month").alias("month"), "label")
        .agg(
            *_class_counts(),
            F.percentile_approx("score", midpoints, 10 * steps).alias("scores"),
        )
    )
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    mid_rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    ranked = sketches.withColumn("score", F.explode("scores")).withColumn(
        "mid_rank", mid_rank
    )
    rank_sum = F.sum(F.col("mid_rank") * F.col("label"))
    auc = (rank_sum - steps * (steps + 1) / 2) / steps**2
    return ranked.groupBy(*group_cols).agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        F.when(has_multiple_values("label"), auc).alias("approx_auc"),
    )
