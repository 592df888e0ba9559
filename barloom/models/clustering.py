"""K-means clustering of stocks by mean return and volatility."""

from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import BarloomError
from barloom.models.inputs import Scaler
from barloom.operators.distributions import return_moments
from barloom.session import checkpoint

_PROFILE_COLUMNS = ("mean_return", "std_return")
_MAX_ITERATIONS = 1000
_MAX_RESTARTS = 10


def cluster_return_profiles(
    returns: DataFrame, clusters: int = 5, min_returns: int = 60, seed: int = 42
) -> DataFrame:
    """Assign a `cluster_no` to each stock with at least `min_returns` returns.

    Clusters are numbered in order of their first ticker. Fewer than `clusters` are returned only
    if there are fewer distinct profiles.
    """
    profiles_df = checkpoint(
        return_moments(returns).filter(F.col("return_days") >= min_returns)
    )
    distinct_count = profiles_df.select(*_PROFILE_COLUMNS).distinct().count()
    if distinct_count <= clusters:
        attempts = [
            profiles_df.withColumn("prediction", F.concat_ws(" ", *_PROFILE_COLUMNS))
        ]
    else:
        attempts = _run_kmeans_restarts(profiles_df, clusters, seed)
    for assignments_df in attempts:
        first_tickers = (
            assignments_df.groupBy("prediction")
            .agg(F.min("ticker").alias("ticker"))
            .collect()
        )
        if len(first_tickers) == min(clusters, distinct_count):
            sorted_labels = [
                row.prediction
                for row in sorted(first_tickers, key=lambda row: row.ticker)
            ]
            label_array = F.lit(sorted_labels).cast("array<string>")
            cluster_no = F.array_position(
                label_array, F.col("prediction").cast("string")
            ).cast("int")
            return assignments_df.select(
                "ticker", *_PROFILE_COLUMNS, cluster_no.alias("cluster_no")
            )
    raise BarloomError(f"No k-means start ended with {clusters} non-empty clusters")


def _run_kmeans_restarts(
    profiles_df: DataFrame, clusters: int, seed: int
) -> Iterator[DataFrame]:
    """Yield converged assignments for successive seeds, since a run can leave a cluster empty."""
    scaled_features = F.array(*Scaler.fit(profiles_df, _PROFILE_COLUMNS).standardize())
    features_df = profiles_df.withColumn("features", array_to_vector(scaled_features))
    # One outlier can dominate the sampling in an initialisation step, so run one step per centroid.
    k_means = KMeans(k=clusters, initSteps=clusters, maxIter=_MAX_ITERATIONS, tol=1e-3)
    for attempt in range(_MAX_RESTARTS):
        yield k_means.setSeed(seed + attempt).fit(features_df).transform(features_df)
