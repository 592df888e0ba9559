"""Gini decision trees and forests on the features and a one-hot encoded ticker.

MLlib's trees store a dense feature array for every row, so with one-hot tickers memory grows
quadratically with the data. Here each row is packed into 25 bytes (`records`) and stays in its
partition. Tasks build local histograms (`tallies`), and Spark merges them and selects the splits
(`levels`).
"""

__all__ = []
