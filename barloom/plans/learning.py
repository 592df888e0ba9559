"""Stages that build features, train and evaluate models, and predict next-day price direction."""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models import comparison
from barloom.models.inputs import checkpoint_model_inputs, with_prediction
from barloom.models.logistic import LogisticModel, logistic_regression
from barloom.models.moments import feature_correlation
from barloom.models.trees import decision_tree, pack_records, random_forest
from barloom.operators import evaluation, features
from barloom.plans.layout import Layout
from barloom.schemas import FEATURED_BARS
from barloom.session import run_concurrently
from barloom.sources.outputs import read_stage, write_result, write_stage


def store_features(bars: DataFrame, out: Layout) -> DataFrame:
    """Write the feature table and its label summary, and return the feature table."""
    features_df = write_stage(features.build_features(bars), out.featured_bars)
    write_result(
        features.label_summary(features_df), out.summary("label_summary"), ["ticker"]
    )
    return features_df


def train_and_compare_models(
    spark: SparkSession,
    out: Layout,
    challengers: Mapping[str, comparison.Classifier] | None = None,
) -> dict[str, DataFrame]:
    """Fit the three standard classifiers, and any `challengers`, on the stored feature table.

    Writes the test set predictions and all evaluation tables, and returns them keyed by name.
    """
    inputs = checkpoint_model_inputs(
        read_stage(spark, out.featured_bars, FEATURED_BARS)
    )
    packed_records = pack_records(inputs)
    # Train the forest once, concurrently with the other models; reuse it for feature importances.
    get_forest = cache(partial(random_forest, packed_records))
    classifiers = {
        "logistic_regression": logistic_regression,
        "decision_tree": lambda _: decision_tree(packed_records).filter(
            ~features.is_train()
        ),
        "random_forest": lambda _: get_forest().predictions(),
        **(challengers or {}),
    }
    predictions = write_stage(
        comparison.score_models(inputs, classifiers), out.model("predictions")
    )
    non_baseline_df = predictions.filter(F.col("model") != comparison.BASELINE)
    outputs = {"predictions": predictions}

    def write(name: str, df: DataFrame, *sort_columns: str) -> DataFrame:
        outputs[name] = write_result(df, out.model(name), sort_columns)
        return outputs[name]

    def write_comparison() -> None:
        auc_df = write("roc_auc", evaluation.roc_auc(non_baseline_df))
        train_count = inputs.filter(features.is_train()).count()
        metrics = write(
            "comparison", comparison.compare_models(predictions, auc_df, train_count)
        )
        write("comparison_long", evaluation.unpivot_metrics(metrics))

    write_tasks = [
        write_comparison,
        lambda: write(
            "roc_curve", evaluation.roc_curve(non_baseline_df), "model", "point_no"
        ),
        lambda: write("confusion_matrix", evaluation.confusion_matrix(predictions)),
        lambda: write(
            "classification_report", evaluation.classification_report(non_baseline_df)
        ),
        lambda: write("feature_correlation", feature_correlation(inputs)),
        lambda: write("feature_importance", get_forest().feature_importance()),
    ]
    run_concurrently(spark, write_tasks)
    return outputs


def store_direction_model(inputs: DataFrame, out: Layout) -> None:
    """Fit the pooled logistic model on all rows with a known `next_return`, and save it."""
    LogisticModel.fit(inputs.filter(F.isnotnull("next_return"))).save(
        out.direction_model
    )


def score_latest_bars(features_df: DataFrame, out: Layout) -> DataFrame:
    """Fit the model on all rows with a known `next_return`, save it, and score the latest bars."""
    inputs = checkpoint_model_inputs(features_df)
    store_direction_model(inputs, out)
    model = LogisticModel.load(features_df.sparkSession, out.direction_model)
    return with_prediction(
        model.transform(inputs.filter(F.isnull("next_return"))), keep=()
    )
