"""Model inputs: the eleven features, one-hot ticker indicators and feature scaling.

The indicators are never expanded into separate columns. Exactly one is set per row, so
`ticker_index` fully encodes them and row size is independent of the number of tickers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import EmptyInputError
from barloom.functions.statistics import has_multiple_values
from barloom.operators.features import chronological_split, is_train
from barloom.operators.ordering import with_row_number
from barloom.schemas import FEATURES, STOCK_COLUMNS, TARGET
from barloom.session import checkpoint_with_partitioning, get_compute_partition_count


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> list[tuple]:
    """Evaluate `agg_exprs` for each column, exposed as `value`. Empty input gives an empty list.

    Unpivoting to one group per column keeps the aggregate narrow enough for Spark's codegen.
    """
    unpivoted_df = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("position", "value")
    )
    return [
        row[1:]
        for row in sorted(unpivoted_df.groupBy("position").agg(*agg_exprs).collect())
    ]


@dataclass(frozen=True)
class Scaler:
    """Training-set means and population standard deviations. Constant columns get a scale of 1."""

    features: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float]
    row_count: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Compute the mean and scale of each feature in one pass."""
        # Rounding error can leave the standard deviation of a constant column slightly above zero.
        mean = F.when(has_multiple_values("value"), F.avg("value")).otherwise(
            F.min("value")
        )
        scale = F.when(has_multiple_values("value"), F.stddev_pop("value")).otherwise(
            1.0
        )
        stats = aggregate_columns(train_df, features, mean, scale, F.count("*"))
        means, scales, counts = zip(
            *(stats or [(None, 1.0, 0)] * len(features)), strict=True
        )
        return cls(features, means, scales, counts[0])

    def standardize(self) -> list[Column]:
        """Return the z-score of each feature, aliased as `z_<feature>`."""
        return [
            ((F.col(name) - mean) / scale).alias(f"z_{name}")
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]

    def combine(self, weights: Sequence[float], intercept: float) -> Column:
        """Return the intercept plus the weighted sum of the z-scores."""
        terms = zip(self.standardize(), weights, strict=True)
        return sum(
            (z_score * float(weight) for z_score, weight in terms),
            F.lit(float(intercept)),
        )


def select_model_inputs(features_df: DataFrame) -> DataFrame:
    """Select the model input columns and add `label` and `split`."""
    columns = [
        *STOCK_COLUMNS,
        "trade_date",
        *FEATURES,
        F.col(TARGET).alias("label"),
        "next_return",
    ]
    return chronological_split(features_df.select(*columns)).drop("row_no")


def checkpoint_model_inputs(features_df: DataFrame) -> DataFrame:
    """Checkpoint the output of `select_model_inputs`, partitioned by stock, for multi-pass fits."""
    # Spark skips this shuffle if feature computation has just partitioned the data by stock.
    partitioned_df = features_df.repartition(
        get_compute_partition_count(features_df.sparkSession), "stock_id"
    )
    return checkpoint_with_partitioning(select_model_inputs(partitioned_df))


def require_training_rows(row_count: int) -> None:
    """Raise `EmptyInputError` if there are no training rows."""
    if not row_count:
        raise EmptyInputError("There are no training rows to fit a model on")


def with_prediction(
    scored_df: DataFrame, keep: Sequence[str] = ("label",)
) -> DataFrame:
    """Select the key and `keep` columns, `prediction` (1 if `score` exceeds 0.5) and `score`."""
    prediction = (F.col("score") > 0.5).cast("int").alias("prediction")
    return scored_df.select("ticker", "trade_date", *keep, prediction, "score")


def encode_ticker(df: DataFrame) -> DataFrame:
    """Return each stock's zero-based `ticker_index`, in ticker order, and `train_rows` count."""
    stocks_df = df.groupBy(*STOCK_COLUMNS).agg(
        F.count_if(is_train()).alias("train_rows")
    )
    indexed_df = with_row_number(stocks_df, ["ticker"], "ticker_index")
    return indexed_df.withColumn(
        "ticker_index", (F.col("ticker_index") - 1).cast("int")
    )


def design_matrix(df: DataFrame) -> DataFrame:
    """Standardise all rows on training statistics. `z_own_ticker` is the active indicator."""
    scaler = Scaler.fit(df.filter(is_train()))
    indicator_mean = F.try_divide("train_rows", F.lit(scaler.row_count))
    indicator_std = F.sqrt(indicator_mean * (1 - indicator_mean))
    z_own_ticker = (1 - indicator_mean) / F.when(
        indicator_std > 0, indicator_std
    ).otherwise(1.0)
    return df.join(encode_ticker(df).drop("ticker"), "stock_id").select(
        "ticker",
        "trade_date",
        "split",
        "label",
        "ticker_index",
        *scaler.standardize(),
        z_own_ticker.alias("z_own_ticker"),
    )


def assemble_features(df: DataFrame) -> DataFrame:
    """Add `features` for MLlib: a sparse vector of the eleven features, then the one-hot ticker."""
    indexed_df = df.join(
        encode_ticker(df).select("stock_id", "ticker_index"), "stock_id"
    )
    encoder = OneHotEncoder(
        inputCol="ticker_index", outputCol="indicators", dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*FEATURES, "indicators"], outputCol="features"
    )
    return assembler.transform(encoder.fit(indexed_df).transform(indexed_df)).drop(
        "indicators"
    )
