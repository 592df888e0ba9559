"""Find near-duplicate embeddings with an exact metric range join.

Unit vectors have cosine similarity >= t if and only if their distance is at most r = sqrt(2 - 2t).
Each vector is assigned to its home cell, the Voronoi cell of its nearest pivot. By the triangle
inequality, if two vectors in different cells are within r, their distances to the boundary between
the cells sum to at most r. Each vector is therefore replicated to every cell whose boundary is
within r / 2, so the cells can be joined independently. Vectors within r / 2 of their pivot form
the cell's core and are linked without pairwise comparison.

The speedup depends on the data. Clustered vectors need few replicas. Uniformly distributed,
high-dimensional vectors are close to most boundaries, so the join degrades towards an all-pairs
comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import lengths_to_bounds, run_bounds
from barloom.llm.columns import digest
from barloom.llm.frames import materialize, seeded_sample
from barloom.llm.linking import (
    NON_CORE,
    LINK_STATS_SCHEMA,
    Pairs,
    Tile,
    core_link_stats,
    assign_tiles,
    deduplicate_items,
    assign_duplicate_clusters,
    map_tiles,
)

# Pivots are broadcast, so cap both their count and their total number of elements. Cells that
# grow too large as a result are tiled.
_MAX_PIVOTS = 2**15
_MAX_PIVOT_VALUES = 2**23
# A tile has two parts, each limited to roughly this many elements or rows, whichever comes first.
_PART_VALUES = 2**21
_PART_ROWS = 2**13
_COSINES_PER_BATCH = 2**21
# A core needs an extra copy of its cell's replicas, which only pays off if the core holds at least
# this fraction of a cell.
_MIN_CORE_SHARE = 0.25
# Safety margin well above rounding error: borderline vectors are replicated and excluded from cores.
_EPSILON = 1e-6

_CELL = ("dimensions", "cell")
_HOME = ("dimensions", "home")
# Replicas (`_VISITOR`) sort last, so the first row of a pair is always in its home cell.
_CORE, _VISITOR = NON_CORE + 1, NON_CORE + 2


def embedding_near_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, cell_rows: int = 4096
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, in double precision, is at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest ID in its connected component) and `kept` (true for that ID).

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or
    has a null ID. Vectors of different dimensions are never linked. Duplicate rows link to each
    other. `cell_rows` is the target cell size and only affects performance.
    """
    if not -1 <= threshold <= 1 or cell_rows < 1:
        raise ValueError("threshold must be from -1 to 1, and cell_rows at least 1")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(_is_valid_vector(vector), digest(vector)).alias("digest"),
        vector.alias("vector"),
    )
    items = deduplicate_items(rows, "vector")
    points = items.select(
        "item", "id", "copies", "vector", F.size("vector").alias("dimensions")
    )

    pivots = _sample_pivots(points, cell_rows, threshold)
    schema = f"{points.schema.toDDL()}, home int, in_core boolean, visits array<int>"
    assignments = materialize(
        points.mapInArrow(partial(_assign_cells, pivots, threshold), schema)
    )
    assignments = _unflag_small_cores(assignments, cell_rows * _MIN_CORE_SHARE)
    tiles = _cell_tiles(assignments, min(2 * cell_rows, _PART_ROWS))
    tile_stats = map_tiles(
        tiles, _CELL, partial(_join_tile, threshold), LINK_STATS_SCHEMA
    )
    link_stats = tile_stats.unionByName(
        core_link_stats(assignments.filter("in_core"), _HOME)
    )
    clusters = assign_duplicate_clusters(rows, items, link_stats).drop("digest")
    return clusters.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & ~F.exists(vector, lambda value: value.isNull())
    )


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into a matrix, rescaling first to avoid over/underflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(points: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sorted_points = points.sort_by("dimensions")
    dimensions = sorted_points["dimensions"].to_numpy()
    for start, end in pairwise(run_bounds(dimensions)):
        yield int(dimensions[start]), sorted_points.slice(start, end - start)


def _sample_pivots(
    points: DataFrame, cell_rows: int, threshold: float
) -> dict[int, np.ndarray]:
    """Return a seeded sample of pivots, keyed by vector dimension.

    Dense regions get more pivots and therefore smaller cells.
    """
    count, max_dim = points.agg(F.count("*"), F.max("dimensions")).first()
    num_pivots = min(
        math.ceil(count / cell_rows), _MAX_PIVOTS, _MAX_PIVOT_VALUES // (max_dim or 1)
    )
    samples = defaultdict(list)
    for batch in seeded_sample(points, num_pivots, "id").toArrow().to_batches():
        for dimensions, rows in _group_by_dimension(batch):
            samples[dimensions].append(_unit_vectors(rows["vector"]))
    return {
        dim: _deduplicate_pivots(np.vstack(samples[dim]), threshold) for dim in samples
    }


def _deduplicate_pivots(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Drop pivots similar to an earlier one, so a large group of near-duplicates shares one core."""
    batch_size = max(1, _COSINES_PER_BATCH // len(pivots))
    is_duplicate = [
        np.tril(
            pivots[start : start + batch_size] @ pivots.T >= threshold, start - 1
        ).any(axis=1)
        for start in range(0, len(pivots), batch_size)
    ]
    return pivots[~np.concatenate(is_duplicate)]


def _assign_cells(
    pivots: dict[int, np.ndarray], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's `home` cell, `in_core` flag and the cells it is replicated to (`visits`).

    Vectors whose dimension has no pivots share a single cell.
    """
    radius = math.sqrt(2 - 2 * threshold)
    for batch in batches:
        for dimensions, points in _group_by_dimension(batch):
            centres = pivots.get(dimensions, np.eye(1, dimensions))
            batch_size = max(1, _COSINES_PER_BATCH // max(centres.shape))
            for start in range(0, len(points), batch_size):
                yield _with_cells(points.slice(start, batch_size), centres, radius)


def _with_cells(
    points: pa.RecordBatch, centres: np.ndarray, radius: float
) -> pa.RecordBatch:
    cosines = _unit_vectors(points["vector"]) @ centres.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0))
    # The distance to a boundary is the cosine difference divided by the distance between the pivots.
    is_near = max_cosines[:, None] - cosines <= radius / 2 * pivot_distances + _EPSILON
    is_near[np.arange(len(points)), home_cells] = False
    cell_ids = np.nonzero(is_near)[1].astype(np.int32)
    replica_cells = pa.ListArray.from_arrays(
        lengths_to_bounds(is_near.sum(axis=1)), cell_ids
    )
    return (
        points.append_column("home", home_cells.astype(np.int32))
        .append_column("in_core", 2 - 2 * max_cosines <= (radius / 2) ** 2 - _EPSILON)
        .append_column("visits", replica_cells)
    )


def _unflag_small_cores(assignments: DataFrame, min_rows: float) -> DataFrame:
    # At most one row per cell, so this is small enough to broadcast.
    core_sizes = assignments.filter("in_core").groupBy(*_HOME).count()
    large_cores = F.broadcast(core_sizes.filter(F.col("count") >= min_rows))
    in_core = F.col("in_core") & F.isnotnull("count")
    return (
        assignments.join(large_cores, list(_HOME), "left")
        .withColumn("in_core", in_core)
        .drop("count")
    )


def _cell_tiles(assignments: DataFrame, part_rows: int) -> DataFrame:
    """Assign vectors to tiles. Replica-replica pairs are skipped, as their home cells cover them."""
    is_home_cell = F.col("cell") == F.col("home")
    kind = (
        F.when(~is_home_cell, _VISITOR)
        .when(F.col("in_core"), _CORE)
        .otherwise(NON_CORE)
    )
    cell = F.explode(F.array_append("visits", F.col("home")))
    members = assignments.withColumn("cell", cell).select(
        *_CELL, "item", kind.alias("kind")
    )
    num_parts = F.greatest(F.count("*") / part_rows, F.sum("dimensions") / _PART_VALUES)
    lower_replica_cells = F.when(
        is_home_cell, F.filter("visits", lambda cell_id: cell_id < F.col("home"))
    )
    tiles = assign_tiles(members, _CELL, num_parts).join(
        assignments.drop("dimensions", "in_core"), "item"
    )
    return tiles.withColumn("lower_visits", lower_replica_cells).drop("visits")


def _join_tile(threshold: float, tile: Tile) -> pa.RecordBatch:
    """Compute link statistics for the similar pairs in one tile.

    Two vectors replicated to each other's cells are compared twice, so only the cell with the
    lower ID counts their link.
    """
    vectors = _unit_vectors(tile.rows["vector"])
    home_cells = tile.column("home")
    replica_cells = tile.rows["lower_visits"]
    # Encode each (row, replica cell) as an integer key, in ascending order, then append a sentinel.
    replica_keys = (
        pc.list_parent_indices(replica_cells).to_numpy() * _MAX_PIVOTS
        + replica_cells.flatten().to_numpy()
    )
    replica_keys = np.append(replica_keys, len(home_cells) * _MAX_PIVOTS)

    def deduplicate_pairs(pairs: Pairs) -> Pairs:
        left, right = pairs
        lookup_keys = left * _MAX_PIVOTS + home_cells[right]
        is_new = replica_keys[replica_keys.searchsorted(lookup_keys)] != lookup_keys
        return left[is_new], right[is_new]

    similar_pairs = tile.pairs_where(
        lambda left, right: vectors[left] @ vectors[right].T >= threshold
    )
    return tile.outcomes(map(deduplicate_pairs, similar_pairs))
