"""Pairwise correlations of stock returns, computed over each pair's common dates."""

from barloom.operators.correlation.hashed import approx_correlated_pairs

__all__ = []
