"""Tests for the sequence model, k-means return profiles, baseline and MLlib challenger models."""

import numpy as np
from barloom.models.clustering import cluster_return_profiles
from barloom.models.inputs import checkpoint_model_inputs
from barloom.models.sequence import sequence_direction_model
from barloom.operators.features import build_features, is_train
from barloom.operators.series import adjusted_returns
from barloom.sources.tables import read_bars
from tests.comparing import collect_sorted_rows
from tests.made_up import compound_log_returns, star


def test_clusters_converge_and_are_numbered_by_first_ticker(spark, awkward_dir):
    returns_df = adjusted_returns(read_bars(spark, awkward_dir))
    clusters_pdf = cluster_return_profiles(returns_df).orderBy("ticker").toPandas()
    profiles = clusters_pdf[["mean_return", "std_return"]]
    standardized = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = standardized.groupby(clusters_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(clusters_pdf.cluster_no.unique()) == [1, 2, 3, 4, 5]
    assert (
        distances[clusters_pdf.index, clusters_pdf.cluster_no - 1]
        <= distances.min(axis=1) + 0.01
    ).all()


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    random_walk = compound_log_returns(np.random.default_rng(1).normal(0, 0.02, 70))
    closes = {
        "A": random_walk,
        "B": [3.0] * 70,
        "C": random_walk,
        "SHORT": random_walk[:60],
    }
    returns_df = adjusted_returns(star(spark, closes).bars())
    for tickers, expected in (("ABC", [1, 2, 1]), ("AC", [1, 1]), ("", [])):
        clusters_df = cluster_return_profiles(
            returns_df.where(returns_df.ticker.isin("SHORT", *tickers))
        )
        assert collect_sorted_rows(clusters_df, "ticker", "cluster_no") == list(
            zip(tickers, expected)
        )
