"""Next-day prediction models, trained on each stock's earlier bars and applied to later ones."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import comparison, logistic, moments, sequence, trees
from barloom.models.inputs import checkpoint_model_inputs, select_model_inputs
from barloom.plans import learning
from barloom.queries.common import resolve_output_layout, read_features
from barloom.queries.features import SPLIT_ROWS_SQL
from barloom.sources.outputs import write_stage
from barloom.sources.tables import read_bars


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_model_inputs(read_features(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's majority class for every test row as a baseline."""
    return comparison.majority_baseline(_read_model_rows(spark, data_dir)).drop("score")


MAJORITY_BASELINE_SQL = f"""
SELECT ticker, trade_date, label,
       if(avg(label) FILTER (split = 'train') OVER () > 0.5, 1, 0) AS prediction
FROM ({SPLIT_ROWS_SQL}) QUALIFY split = 'test'
"""


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regularised logistic regression across all stocks and return test predictions."""
    return logistic.logistic_regression(_read_model_rows(spark, data_dir))


def per_stock_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate logistic regression for each stock and return test predictions."""
    return logistic.per_stock_logistic(
        select_model_inputs(read_features(spark, data_dir))
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 decision tree using Gini impurity and score both training and test rows."""
    return trees.decision_tree(trees.pack_records(_read_model_rows(spark, data_dir)))


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over tree depth and leaf size using chronological validation."""
    return trees.tune_decision_tree(_read_model_rows(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (300 trees, maximum depth 30) and return test predictions."""
    return trees.random_forest(
        trees.pack_records(_read_model_rows(spark, data_dir))
    ).predictions()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's twelve most important features."""
    return trees.random_forest(
        trees.pack_records(_read_model_rows(spark, data_dir))
    ).feature_importance()


def next_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next day's return using ridge regression."""
    return moments.next_return_regression(_read_model_rows(spark, data_dir))


def sequence_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a recurrent network run over each stock's full history."""
    return sequence.sequence_direction_model(read_bars(spark, data_dir))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model year by year, training each fold on earlier years only."""
    return comparison.walk_forward_validation(_read_model_rows(spark, data_dir))


def backtest_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model's signals against buy-and-hold for each stock."""
    return comparison.backtest_direction_model(read_bars(spark, data_dir))


def score_latest_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all history, save the model, and predict each stock's next-day direction."""
    layout = resolve_output_layout(spark, out_dir, "forecast")
    return learning.score_latest_bars(read_features(spark, data_dir), layout)


def train_and_compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three classifiers, save their evaluation results, and compare with the baseline."""
    layout = resolve_output_layout(spark, out_dir, "models")
    write_stage(read_features(spark, data_dir), layout.featured_bars)
    return learning.train_and_compare_models(spark, layout)["comparison"]
