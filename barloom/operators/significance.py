"""Statistical significance tests for differences in model accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.schemas import FACT_KEY

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96


def _count_outcome_patterns(forecasts: DataFrame) -> DataFrame:
    """Count the stock-days for each distinct `calls` array of sorted (`model`, `is_right`) pairs.

    Predictions are deduplicated first, so an array has at most one entry per model.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    return (
        forecasts.filter(label.isin(0, 1) & prediction.isin(0, 1))
        .groupBy(*FACT_KEY, "model")
        .agg(F.max_by(prediction == label, "forecast_id").alias("is_right"))
        .groupBy(*FACT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("model", "is_right"))).alias("calls"))
        .groupBy("calls")
        .agg(F.count("*").alias("days"))
    )


def paired_model_comparison(
    forecasts: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Run an uncorrected McNemar's test for each model pair on the stock-days both predicted.

    A model's prediction is its valid row with the highest `forecast_id`. `z_score` is null if there
    are no discordant pairs, and `better_model` is null unless `abs(z_score)` exceeds `critical_z`.
    Models are paired once per outcome pattern rather than once per stock and day.
    """
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    z_score = F.col("z_score")

    def count_days(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("days")).otherwise(0))

    only_a = count_days(a_correct & ~b_correct)
    only_b = count_days(b_correct & ~a_correct)
    remaining_outcomes = F.slice("calls", F.col("place") + 2, F.size("calls"))
    better_model = F.when(z_score > 0, F.col("model_a")).otherwise(F.col("model_b"))
    return (
        _count_outcome_patterns(forecasts)
        .select("*", F.posexplode("calls").alias("place", "a"))
        .select("days", "a", F.explode(remaining_outcomes).alias("b"))
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            F.sum("days").alias("shared_calls"),
            (count_days(a_correct) / F.sum("days")).alias("accuracy_a"),
            (count_days(b_correct) / F.sum("days")).alias("accuracy_b"),
            only_a.alias("only_a_right"),
            only_b.alias("only_b_right"),
            F.try_divide(only_a - only_b, F.sqrt(only_a + only_b)).alias("z_score"),
        )
        .withColumn("better_model", F.when(F.abs(z_score) > critical_z, better_model))
    )
