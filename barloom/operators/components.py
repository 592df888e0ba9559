"""Connected components of an undirected graph, computed on Spark or locally within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.joins import with_group_aggregates
from barloom.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `parent`, the minimum node of its component.

    These root nodes get no row of their own. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), so a chain converges in a roughly logarithmic number of iterations.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges = edges.filter(F.col("node") != F.col("parent")).distinct()
    edges = checkpoint(edges.mapInArrow(_contract_batches, edges.schema))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars with the same connectivity, to save iterations."""
    for batch in batches:
        nodes = pa.chunked_array(batch.columns).unique().sort()
        endpoints = (pc.index_in(column, nodes).to_numpy() for column in batch.columns)
        roots = local_components(len(nodes), *endpoints)
        stars = pa.record_batch({"node": nodes, "parent": nodes.take(roots)})
        yield stars.filter(roots != np.arange(len(nodes)))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "parent", lowest=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_parent(edges.union(edges.select("parent", "node")))
    return neighbours.filter(F.col("parent") > F.col("node")).select(
        F.col("parent").alias("node"), F.least("node", "lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    relinked = _with_min_parent(edges).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    by_endpoint = edges.unpivot([], ["node", "parent"], "role", "end").groupBy("end")
    has_extra_edges = (F.count_if(F.col("role") == "node") > 0) & (F.count("*") > 1)
    return (
        by_endpoint.agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, for nodes 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
