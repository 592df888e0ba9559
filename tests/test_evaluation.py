"""Tests for forecast evaluation metrics."""

import pytest
from pyspark.sql import functions as F

from barloom.operators import evaluation
from barloom.queries.forecasts import ROC_CURVE_SQL
from barloom.session import create_small_dataframe
from barloom.sources.tables import read_table
from tests.comparing import assert_same_rows, pairwise_auc, run_sql, collect_sorted_rows

# Known confusion matrix counts (TN, FP, FN, TP) with their accuracy, precision, recall and F1.
KNOWN_RESULTS = {
    "naive_baseline": ((0, 597, 0, 648), (0.5205, 0.5205, 1.0, 0.6846)),
    "random_forest": ((273, 324, 281, 367), (0.5141, 0.5311, 0.5664, 0.5482)),
    "decision_tree": ((36, 561, 45, 603), (0.5133, 0.518, 0.9306, 0.6656)),
    "logistic_regression": ((181, 416, 207, 441), (0.4996, 0.5146, 0.6806, 0.586)),
    "never_up": ((3, 0, 1, 0), (0.75, 0.0, 0.0, 0.0)),
}


@pytest.fixture(scope="module")
def calls(spark):
    rows = [
        (model, *divmod(cell, 2))
        for model, (counts, _) in KNOWN_RESULTS.items()
        for cell, count in enumerate(counts)
        for _ in range(count)
    ]
    return create_small_dataframe(
        spark, rows, "model string, label int, prediction int"
    )


def test_binary_metrics_match_known_results(calls):
    actual = collect_sorted_rows(
        evaluation.binary_metrics(calls), "model", *evaluation.METRICS
    )
    assert actual == sorted(
        (model, *metrics) for model, (_, metrics) in KNOWN_RESULTS.items()
    )


def test_classification_report_matches_known_results(calls):
    report_df = evaluation.classification_report(calls).where("model = 'decision_tree'")
    assert collect_sorted_rows(report_df.drop("model")) == [
        ("accuracy", 0.5133, 0.5133, 0.5133, 0.5133),
        ("down", 0.4444, 0.0603, 0.1062, 597.0),
        ("macro avg", 0.4812, 0.4954, 0.3859, 1245.0),
        ("up", 0.518, 0.9306, 0.6656, 648.0),
        ("weighted avg", 0.4828, 0.5133, 0.3973, 1245.0),
    ]


def test_roc_curve_and_auc_are_exact_when_models_span_partitions(
    spark, awkward_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    forecasts_df = read_table(spark, awkward_dir, "forecast_log")
    assert_same_rows(
        evaluation.roc_curve(forecasts_df), run_sql(ROC_CURVE_SQL, awkward_dir)
    )
    aucs = dict(collect_sorted_rows(evaluation.roc_area(forecasts_df), "model", "auc"))
    assert (aucs.pop("Tied"), aucs.pop("one_label")) == (0.5, None)
    by_model = dict(list(forecasts_df.toPandas().groupby("model")))
    expected = {
        name: pairwise_auc(by_model[name].label, by_model[name].score) for name in aucs
    }
    assert aucs == pytest.approx(expected, abs=1e-12)
    assert len(aucs) == 2


def test_approx_auc_is_close_to_exact_across_score_distributions(spark):
    label = (F.rand(1) < 0.3).cast("int")
    df = spark.range(60_000).select(
        "id", label.alias("label"), F.rand(2).alias("noise")
    )
    signal = F.col("noise") + 0.3 * F.col("label")
    scores = {
        "smooth": signal,
        "narrow": 0.5 + signal * 1e-9,
        "tied": F.round(signal * 2),
        "tiny": F.when(F.col("id") < 9, signal),
        "one_label": F.when(F.col("label") == 1, signal),
    }
    forecasts_df = (
        df.withColumns(scores)
        .unpivot("label", list(scores), "model", "score")
        .withColumn("trade_date", F.lit("2021-03-04").cast("date"))
    )
    exact_aucs = dict(
        collect_sorted_rows(evaluation.roc_area(forecasts_df), "model", "auc")
    )
    approx_aucs = dict(
        collect_sorted_rows(
            evaluation.approx_monthly_auc(forecasts_df), "model", "approx_auc"
        )
    )
    assert approx_aucs == pytest.approx(exact_aucs, abs=0.003)
