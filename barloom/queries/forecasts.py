"""Evaluation queries for the next-day direction predictions in the forecast log."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import evaluation, significance
from barloom.queries.common import round_half_even_sql
from barloom.sources.tables import read_table

VALID_PREDICTIONS_SQL = (
    "FROM forecast_log WHERE label IN (0, 1) AND prediction IN (0, 1)"
)

_VALID_SCORES_SQL = "FROM forecast_log WHERE label IN (0, 1) AND isfinite(score)"

_CLASS_METRICS_SQL = f"""
SELECT model, class, count(*) FILTER (label = class) AS support,
       count(*) FILTER (label = class AND prediction = class) AS hits,
       count(*) FILTER (prediction = class) AS calls, avg((label = prediction)::INT) AS accuracy,
       hits / greatest(calls, 1) AS precision, hits / greatest(support, 1) AS recall,
       2 * hits / greatest(calls + support, 1) AS f1
FROM (SELECT *, unnest([0, 1]) AS class {VALID_PREDICTIONS_SQL}) GROUP BY model, class
"""


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall and F1 in long format."""
    return evaluation.unpivot_metrics(
        evaluation.binary_metrics(_read_forecasts(spark, data_dir))
    )


BINARY_METRICS_SQL = f"""
SELECT model, metric, {round_half_even_sql("value", 4)} AS score
FROM (SELECT model, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
             unnest([accuracy, precision, recall, f1]) AS value
      FROM ({_CLASS_METRICS_SQL}) WHERE class = 1)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix for each model."""
    return evaluation.confusion_matrix(_read_forecasts(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT model, if(class = 0, 'actual_down', 'actual_up') AS actual,
       if(class = 0, hits, support - hits) AS predicted_down,
       support - predicted_down AS predicted_up
FROM ({_CLASS_METRICS_SQL})
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with their averages."""
    return evaluation.classification_report(_read_forecasts(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS ({_CLASS_METRICS_SQL}), lines AS (
    SELECT model, if(class = 0, 'down', 'up') AS row_label, precision, recall, f1, support
    FROM classes
    UNION ALL SELECT DISTINCT model, 'accuracy', accuracy, accuracy, accuracy, accuracy FROM classes
    UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
              FROM classes GROUP BY model
    UNION ALL SELECT model, 'weighted avg', weighted_avg(precision, support),
                     weighted_avg(recall, support), weighted_avg(f1, support), sum(support)
              FROM classes GROUP BY model
)
SELECT model, row_label, {round_half_even_sql("precision", 4)} AS precision,
       {round_half_even_sql("recall", 4)} AS recall, {round_half_even_sql("f1", 4)} AS f1_score,
       {round_half_even_sql("support", 4)} AS support
FROM lines
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_read_forecasts(spark, data_dir))


ROC_CURVE_SQL = f"""
WITH steps AS (
    SELECT model, score, sum(label) AS ups, sum(1 - label) AS downs {_VALID_SCORES_SQL} GROUP BY ALL
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 {_VALID_SCORES_SQL}
)
SELECT model, row_number() OVER falling - 1 AS point_no, score AS threshold,
       sum(downs) OVER falling / nullif(sum(downs) OVER (PARTITION BY model), 0) AS fpr,
       sum(ups) OVER falling / nullif(sum(ups) OVER (PARTITION BY model), 0) AS tpr
FROM steps WINDOW falling AS (PARTITION BY model ORDER BY score DESC NULLS FIRST)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return evaluation.roc_auc(_read_forecasts(spark, data_dir))


ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT model, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    {_VALID_SCORES_SQL} WINDOW rising AS (PARTITION BY model ORDER BY score)
), sums AS (
    SELECT model, sum(label)::BIGINT AS positives, count(*) - positives AS negatives,
           sum(mid_rank * label) - positives * (positives + 1) / 2 AS wins
    FROM ranked GROUP BY model
)
SELECT model,
       array_to_string([upper(word[:1]) || lower(word[2:])
                        FOR word IN regexp_split_to_array(model, '[_ ]')], ' ') AS display_name,
       positives, negatives, {round_half_even_sql("wins / nullif(positives * negatives, 0)", 4)} AS auc
FROM sums
"""


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC to within 0.003 to track performance drift."""
    return evaluation.approx_monthly_auc(_read_forecasts(spark, data_dir))


def model_accuracy_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy with the majority-class baseline by sector and month."""
    stocks = read_table(spark, data_dir, "stocks")
    return evaluation.accuracy_by_sector(_read_forecasts(spark, data_dir), stocks)


MODEL_ACCURACY_BY_SECTOR_SQL = f"""
SELECT model, coalesce(sector, 'Unknown') AS sector, date_trunc('month', trade_date)::DATE AS month,
       count(*) AS forecasts, sum((label = prediction)::INT) / forecasts AS accuracy,
       greatest(sum(label), sum(1 - label)) / forecasts AS majority_share,
       accuracy > majority_share AS beats_majority
FROM ({VALID_PREDICTIONS_SQL}) LEFT JOIN stocks USING (stock_id) GROUP BY 1, 2, 3
"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant difference in accuracy (McNemar's test)."""
    return significance.paired_model_comparison(_read_forecasts(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH calls AS (
    SELECT model, stock_id, trade_date, (label = prediction)::INT AS hit {VALID_PREDICTIONS_SQL}
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model, stock_id, trade_date)
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_calls,
       avg(a.hit) AS accuracy_a, avg(b.hit) AS accuracy_b,
       count(*) FILTER (a.hit > b.hit) AS only_a_right,
       count(*) FILTER (a.hit < b.hit) AS only_b_right,
       (only_a_right - only_b_right) / sqrt(nullif(only_a_right + only_b_right, 0)) AS z_score,
       CASE WHEN z_score > 1.96 THEN a.model WHEN z_score < -1.96 THEN b.model END AS better_model
FROM calls AS a JOIN calls AS b USING (stock_id, trade_date)
WHERE a.model < b.model GROUP BY a.model, b.model
"""
