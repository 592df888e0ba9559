"""Shared similarity join steps: exact deduplication, tiling of large groups, and clustering.

Pairs are never materialized as rows. A task compares the items in a tile and emits, for each linked
item, only its link count and one edge that preserves connectivity.

Large groups of near duplicates skip pairwise comparison. Items within half the distance threshold
of a common centroid form a core: by the triangle inequality they are all linked, so they only need
to be counted.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.arrays import run_bounds
from barloom.llm.frames import salted_join, materialize, salt_bitmask
from barloom.operators.components import connected_components, local_components
from barloom.session import session_setting, get_compute_partition_count

Pairs = tuple[np.ndarray, np.ndarray]

LINK_STATS_SCHEMA = "item long, id long, links long, lowest_id long"
NON_CORE = 0

_PAIRS_PER_BATCH = 2**19
_TILES_PER_BATCH = 32


def deduplicate_items(df: DataFrame, *content_cols: str) -> DataFrame:
    """Materialize one numbered `item` per `digest`, with its minimum `id` and `copies` count."""
    aggregates = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        salt_bitmask("id"),
    )
    items = (
        df.dropna(subset=["id", "digest"])
        .groupBy("digest", *content_cols)
        .agg(*aggregates)
    )
    return materialize(items.withColumn("item", F.monotonically_increasing_id()))


def assign_tiles(
    members: DataFrame, group: Sequence[str], num_parts: Column
) -> DataFrame:
    """Assign each group's members to two-part tiles. Requires the columns `item` and `kind`.

    Members of each kind are hash-partitioned into `num_parts` parts, given as an aggregate
    expression. Each pair of parts, `low` and `high`, forms a tile, but only `NON_CORE` members are
    paired with members of the same kind.
    """
    keys = [*group, "kind"]
    group_window = Window.partitionBy(*group)
    row_count = F.count("*")
    part_counts = members.groupBy(*keys).agg(
        F.least(F.ceil(num_parts), row_count).alias("parts"), salt_bitmask("item")
    )
    part_ranges = part_counts.withColumns(
        {
            "first": F.sum("parts").over(group_window.orderBy("kind")) - F.col("parts"),
            "others": F.sequence(F.lit(0), F.sum("parts").over(group_window) - 1),
        }
    )

    def should_compare(other: Column) -> Column:
        return (F.col("kind") == NON_CORE) | ~(other - F.col("first")).between(
            0, F.col("parts") - 1
        )

    tile_plan = materialize(
        part_ranges.withColumn("others", F.filter("others", should_compare))
    )
    part = (F.col("first") + F.pmod(F.xxhash64("item"), "parts")).alias("part")
    joined = salted_join(members, tile_plan, keys, "item")
    exploded = joined.select(*group, "item", part, F.explode("others").alias("other"))
    tile_keys = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return exploded.withColumns(tile_keys).drop("other")


def core_link_stats(members: DataFrame, core_keys: Sequence[str]) -> DataFrame:
    """Return `LINK_STATS_SCHEMA` rows for the links within cores, which are fully connected.

    The number of cores must be bounded because their aggregates are broadcast.
    """
    aggregates = F.sum("copies").alias("rows"), F.min("id").alias("lowest_id")
    joined = members.join(
        F.broadcast(members.groupBy(*core_keys).agg(*aggregates)), list(core_keys)
    )
    links = (F.col("rows") - F.col("copies")).alias("links")
    return joined.select("item", "id", links, "lowest_id")


class Tile:
    """One tile's rows, sorted by part. Each pair has a row in `left` and a later row in `right`."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        low = self.shared("low")
        high = self.shared("high")
        self.left = slice(0, int(self.column("part").searchsorted(low, side="right")))
        self.right = slice(0 if low == high else self.left.stop, len(rows))

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()

    def shared(self, name: str) -> int:
        """Return the value of a column that is constant within the tile."""
        return self.rows[name][0].as_py()

    def pairs_where(
        self, predicate: Callable[[slice, slice], np.ndarray]
    ) -> Iterator[Pairs]:
        """Yield the pairs selected by the matrix `predicate(rows, columns)`, in bounded batches."""
        step = max(1, _PAIRS_PER_BATCH // max(1, self.right.stop - self.right.start))
        for start in range(0, self.left.stop, step):
            rows = slice(start, min(start + step, self.left.stop))
            columns = slice(max(start + 1, self.right.start), self.right.stop)
            if len(matches := np.flatnonzero(predicate(rows, columns))):
                first, second = np.divmod(matches, columns.stop - columns.start)
                first = first + rows.start
                second = second + columns.start
                yield first[first < second], second[first < second]

    def outcomes(self, links: Iterable[Pairs]) -> pa.RecordBatch:
        """Return a `LINK_STATS_SCHEMA` row for each linked item.

        Each holds the number of rows the item links to and the minimum ID in its component.
        """
        size = len(self.rows)
        ids = self.column("id")
        copies = self.column("copies")
        counts = np.zeros(size, np.int64)
        component = np.arange(size)
        for first, second in links:
            np.add.at(counts, first, copies[second])
            np.add.at(counts, second, copies[first])
            component = local_components(size, component[first], component[second])[
                component
            ]
        min_ids = ids.copy()
        np.minimum.at(min_ids, component, ids)
        linked = np.flatnonzero(counts)
        cols = self.column("item"), ids, counts, min_ids[component]
        return pa.record_batch(
            [col[linked] for col in cols], ["item", "id", "links", "lowest_id"]
        )


def map_tiles(
    dealt: DataFrame,
    group: Sequence[str],
    work: Callable[[Tile], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to each tile.

    Most tiles have only two rows, too few to justify the overhead of one grouped UDF call each.
    """
    keys = [*group, "low", "high"]

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in keys]
            for start, end in pairwise(run_bounds(*columns).tolist()):
                yield [column[start] for column in columns], batch.slice(
                    start, end - start
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(split_by_tile(batches), itemgetter(0))
        tiles = (
            Tile(pa.concat_batches([rows for _, rows in chunks]))
            for _, chunks in by_tile
        )
        return map(pa.concat_batches, batched(map(work, tiles), _TILES_PER_BATCH))

    repartitioned = dealt.repartition(
        get_compute_partition_count(dealt.sparkSession), *keys
    )
    return repartitioned.sortWithinPartitions(*keys, "part").mapInArrow(
        process_partition, schema
    )


def assign_duplicate_clusters(
    df: DataFrame, items: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Return `id`, `digest`, `n_links`, `class_id` and `kept` for each source row of `items`.

    Rows with a null ID or digest have no links and are always kept.
    """
    link_stats = materialize(link_stats)
    # Disable broadcast joins: the links grow with the corpus, however small their estimated size.
    with session_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        parents = connected_components(link_stats.select("id", "lowest_id"))
    item_clusters = (
        items.join(
            link_stats.groupBy("item").agg(F.sum("links").alias("links")),
            "item",
            "left",
        )
        .join(parents.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            "salts",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "id").alias("class_id"),
        )
    )
    keyed_df = df.select(
        "id", F.when(F.isnotnull("id"), F.col("digest")).alias("digest")
    )
    class_id = F.coalesce("class_id", "id")
    return salted_join(keyed_df, item_clusters, ["digest"], "id", "left").select(
        "id",
        "digest",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )
