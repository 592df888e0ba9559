"""Mix sources to target weights using whole documents and subset-sum budget fitting.

Each source first contributes as many full passes over its documents as its target allows. The
remaining budget is fitted on a histogram of exact document lengths rather than on the documents
themselves: most is allocated proportionally to preserve the length distribution, and the rest by a
bounded knapsack. Seeded sampling then selects the documents of each length.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_text,
    unwrap_rows,
    wrap_rows,
)
from barloom.llm.frames import materialize
from barloom.operators.ordering import with_row_number
from barloom.session import create_small_dataframe

Weights = Mapping[str | None, float] | Sequence[float]

# Number of tokens in each budget reserved for the knapsack step.
_KNAPSACK_BUDGET = 2**15
# Number of sampling buckets per source and length, so no single task ranks all their documents.
_NUM_BUCKETS = 1024

_QUOTA_SCHEMA = (
    "source string, size long, source_size long, target double, passes long, extra long"
)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_passes: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, and the number of `copies` in the mix.

    The budget, `budget_share` of the corpus, is split across sources by weight. Each target is
    capped at `max_passes` times the source size, and the excess is redistributed by weight. A
    source's sampled sizes sum to its rounded target if the documents left for the knapsack step
    allow it, and otherwise to the nearest reachable total.

    Args:
        documents: Must have a `source` column; null is treated as a separate source. Duplicate rows
            are counted individually, and rows of size 0 are never sampled. Scanned twice.
        weights: A mapping from source to weight, where missing sources get 0, or a sequence
            assigned cyclically to the sources in code point order, nulls last.
        size: Document length in tokens, with null treated as 0. Defaults to the word count.
        seed: Sampling seed. The sample does not depend on partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_passes) < 0:
        raise ValueError(
            "There must be weights, and no weight or budget may be negative"
        )
    length = count_matches(document_text(), WORD_PATTERN) if size is None else size
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucket = F.struct(
        F.col("source").cast("string").alias("source"),
        F.coalesce(length, F.lit(0)).cast("long").alias("size"),
        F.pmod(sample_hash, F.lit(_NUM_BUCKETS)).alias("number"),
    )
    bucketed = wrap_rows(documents, bucket.alias("lot"), sample_hash.alias("draw"))
    buckets = materialize(bucketed.groupBy("lot").agg(F.count("*").alias("documents")))

    lengths = buckets.groupBy("lot.source", "lot.size").agg(
        F.sum("documents").alias("documents")
    )
    source_size = F.sum(F.col("size") * F.col("documents")).alias("source_size")
    sources = materialize(
        _with_weights(lengths.groupBy("source").agg(source_size), weights)
    )
    targets = sources.withColumn(
        "target", _target_size(sources, budget_share, max_passes)
    )
    quotas = (
        lengths.groupBy("source")
        .cogroup(targets.groupBy("source"))
        .applyInArrow(partial(_compute_source_quotas, seed), _QUOTA_SCHEMA)
    )

    bucket_window = Window.partitionBy("lot").orderBy("draw")
    is_sampled = F.row_number().over(bucket_window) <= F.col("extra")
    with_quotas = bucketed.join(_allocate_bucket_quotas(quotas, buckets), "lot")
    mixed = with_quotas.withColumn("copies", F.col("passes") + is_sampled.cast("int"))
    return unwrap_rows(mixed, "size", "source_size", "target", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    copies = F.array_repeat(F.struct("*"), F.col("copies").cast("int"))
    return mixed.select(F.inline(copies))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the `counts` documents of each positive size to select to fill `budget`."""
    proportional_budget = max(budget - _KNAPSACK_BUDGET, 0)
    fractions, selected = np.modf(
        counts * (proportional_budget / max(sizes @ counts, 1))
    )
    selected = selected.astype(np.int64)
    # Pareto sampling: while the budget allows, round each count up with probability close to its
    # fractional part.
    remaining = proportional_budget - sizes @ selected
    uniform = rng.random(len(sizes))
    for size_idx in np.argsort(fractions * (uniform - 1) / ((1 - fractions) * uniform)):
        if fractions[size_idx] and sizes[size_idx] <= remaining:
            selected[size_idx] += 1
            remaining -= sizes[size_idx]
    return selected + _bounded_knapsack(
        sizes, counts - selected, budget - sizes @ selected, rng
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total size is closest to `budget`. Ties go to the lower total.

    Binary splitting divides each count into bundles of 1, 2, 4 and so on, which can be combined
    into any quantity up to that count.
    """
    bundles = []
    for size_idx in rng.permutation(np.flatnonzero(sizes < 2 * budget)):
        remaining = min(counts[size_idx], 2 * budget // sizes[size_idx])
        quantity = 1
        while remaining:
            bundles.append((size_idx, min(quantity, remaining)))
            remaining = max(remaining - quantity, 0)
            quantity = 2 * quantity
    bundles.sort(key=lambda bundle: bundle[1])

    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_idx, (size_idx, quantity) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_size = sizes[size_idx] * quantity
        sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[sums], backpointers[sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        size_idx, quantity = bundles[backpointers[total]]
        selected[size_idx] += quantity
        total -= sizes[size_idx] * quantity
    return selected


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_small_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            F.broadcast(lookup), lookup.name.eqNullSafe(sources.source), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    index = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "rank")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), index)
    ).drop("rank")


def _target_size(sources: DataFrame, budget_share: float, max_passes: int) -> Column:
    """Compute each source's target size by water-filling.

    The level, in tokens per unit of weight, is raised until no additional source reaches its cap.
    """
    weight = F.col("weight")
    cap = max_passes * F.col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(weight * level, cap.cast("double"))
        level = next_level


def _compute_source_quotas(seed: int, lengths: pa.Table, source: pa.Table) -> pa.Table:
    """Return, per length in one source, the full passes and how many documents get an extra copy.

    A source of n tokens has at most sqrt(2n) + 1 distinct lengths, which bounds the group size.
    """
    lengths, (source_stats,) = lengths.sort_by("size"), source.to_pylist()
    sizes = lengths["size"].to_numpy()
    counts = lengths["documents"].to_numpy()
    passes, budget = divmod(
        round(source_stats["target"]), max(source_stats["source_size"], 1)
    )
    rng = np.random.default_rng([seed, source_stats["source_size"]])
    extra = np.zeros_like(counts)
    has_tokens = sizes > 0
    extra[has_tokens] = fit_budget(sizes[has_tokens], counts[has_tokens], budget, rng)
    return pa.table(
        {
            "source": lengths["source"],
            "size": sizes,
            "source_size": np.full(len(sizes), source_stats["source_size"]),
            "target": np.full(len(sizes), source_stats["target"]),
            "passes": np.where(has_tokens, passes, 0),
            "extra": extra,
        }
    )


def _allocate_bucket_quotas(quotas: DataFrame, buckets: DataFrame) -> DataFrame:
    """Set each bucket's `extra` to its length's quota minus the documents in preceding buckets."""
    join_key = F.struct("source", "size").alias("length")
    length_window = Window.partitionBy("length").orderBy(F.xxhash64("lot"), "lot")
    preceding_count = F.sum("documents").over(length_window) - F.col("documents")
    return (
        buckets.select("*", "lot.source", "lot.size")
        .select("lot", "documents", join_key)
        .join(quotas.select("*", join_key), "length")
        .withColumn("extra", F.col("extra") - preceding_count)
    )
