"""Find histogram sort splitters: boundary keys that range-partition a table by weight.

A sampling-based range partitioner only balances estimated row counts. Here, each pass sums the
exact weight between candidate boundaries across all partitions and refines only the intervals
where a splitter is still too far from its target. The weight and row count below each splitter are
then known exactly, so a single shuffle can both sort and number the rows.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import long_array
from barloom.llm.frames import materialize
from barloom.session import create_small_dataframe

# The low bits of a `sort_key`, used only to break ties within a group.
TIE_BITS = 24
GROUP_BITS = 63 - TIE_BITS

# Histogram buckets start at multiples of 2^shift. The shifts are fixed, so a splitter does not
# depend on which other splitters are requested with it.
_FIRST_SHIFT = 54
_SHIFT_STEP = 6


class SplitTarget(NamedTuple):
    """The target fraction of total weight below a splitter, and the allowed deviation from it."""

    share: float
    slack: float


class Splitter(NamedTuple):
    """A boundary key, with the total weight and count of the rows that have smaller keys."""

    key: int
    weight_below: int
    rows_below: int


class _Interval(NamedTuple):
    """Summary statistics for the rows between two candidate boundaries."""

    low: int
    high: int
    weight: int
    rows: int
    heaviest: int


def sort_key(group: Column, tie_breaker: Column) -> Column:
    """Build a non-negative key that sorts by the low `GROUP_BITS` of `group`, then by a hash."""
    tie_hash = F.xxhash64(tie_breaker).bitwiseAND(2**TIE_BITS - 1)
    return (
        F.shiftleft(group.bitwiseAND(2**GROUP_BITS - 1), TIE_BITS) + tie_hash
    ).alias("key")


def uniform_split_targets(num_ranges: int, tolerance: float) -> list[SplitTarget]:
    """Return targets for `num_ranges` ranges, each within a relative `tolerance` of the mean weight."""
    return [
        SplitTarget(i / num_ranges, tolerance / num_ranges / 2)
        for i in range(1, num_ranges)
    ]


def find_splitters(
    df: DataFrame, weight_column: str, targets: Sequence[SplitTarget]
) -> list[Splitter]:
    """Find one splitter per target over the `key` column from `sort_key`. Weights must be positive.

    An unreachable target gets the closest possible splitter. Rows with equal keys are never split
    up, nor is a group whose total weight is at most the maximum row weight. The first pass collects
    at most 512 intervals to the driver, and later passes at most 64 per unresolved splitter.
    """
    weights = materialize(df.select("key", F.col(weight_column).alias("weight")))
    intervals = _count_intervals(weights, _FIRST_SHIFT)
    if not intervals:
        return [Splitter(0, 0, 0)] * len(targets)
    while True:
        splitters, to_refine = _select_splitters(intervals, targets)
        if not to_refine:
            return splitters
        # Within each interval to refine, all keys share a prefix above this many low bits.
        suffix_bits = max(
            (interval.low ^ interval.high).bit_length() for interval in to_refine
        )
        prefixes = ([interval.low >> suffix_bits] for interval in to_refine)
        prefix_df = F.broadcast(
            create_small_dataframe(df.sparkSession, prefixes, "prefix long")
        )
        matched = weights.join(
            prefix_df, F.shiftright("key", suffix_bits) == prefix_df.prefix, "semi"
        )
        refined = _count_intervals(
            matched, (suffix_bits - 1) // _SHIFT_STEP * _SHIFT_STEP
        )
        intervals = sorted(set(intervals) - to_refine | set(refined))


def _count_intervals(weights: DataFrame, shift: int) -> list[_Interval]:
    aggregates = (
        F.min("key"),
        F.max("key"),
        F.sum("weight"),
        F.count("*"),
        F.max("weight"),
    )
    histogram = weights.groupBy(F.shiftright("key", shift)).agg(*aggregates)
    return sorted(_Interval(*row[1:]) for row in histogram.collect())


def _select_splitters(
    intervals: Sequence[_Interval], targets: Sequence[SplitTarget]
) -> tuple[list[Splitter], set[_Interval]]:
    """Return the closest candidate to each target and the splittable intervals that need refining."""
    candidates = [Splitter(0, 0, 0)]
    for interval in intervals:
        _, weight, row_count = candidates[-1]
        candidates.append(
            Splitter(
                interval.high + 1, weight + interval.weight, row_count + interval.rows
            )
        )
    cum_weights = [candidate.weight_below for candidate in candidates]
    max_row_weight = max(interval.heaviest for interval in intervals)

    splitters, to_refine = [], set()
    for fraction, tolerance in targets:
        target_weight = fraction * cum_weights[-1]
        upper = bisect_left(cum_weights, target_weight, 1)
        error, nearest = min(
            (abs(cum_weights[i] - target_weight), i) for i in (upper - 1, upper)
        )
        splitters.append(candidates[nearest])
        low, high, weight, *_ = target_interval = intervals[upper - 1]
        splittable = (low ^ high) >> (TIE_BITS if weight <= max_row_weight else 0)
        if error > tolerance * cum_weights[-1] and splittable:
            to_refine.add(target_interval)
    return splitters, to_refine


def range_partition_id(splitters: Iterable[Splitter]) -> Column:
    """Return each row's partition ID: the number of splitters <= its `key`, found by binary search."""
    upper_bounds = sorted(splitter.key - 1 for splitter in splitters)
    steps = long_array(
        2**bit for bit in reversed(range(len(upper_bounds).bit_length()))
    )

    def advance(index: Column, step: Column) -> Column:
        is_above = F.col("key") > F.get(long_array(upper_bounds), index + step - 1)
        return F.when(is_above, index + step).otherwise(index)

    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)
