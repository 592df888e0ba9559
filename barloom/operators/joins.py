"""Join helpers for very large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.statistics import total
from barloom.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_NUM_SALT_BUCKETS = 64
_BLOOM_FILTER_WORDS = 2**20


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def is_broadcastable(df: DataFrame) -> bool:
    """Measure whether a stored or checkpointed table with a flat schema can be broadcast."""
    if not _is_broadcast_enabled(df):
        return False
    size_exprs = [
        total(F.octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    num_rows, *string_bytes = df.agg(F.count("*"), *size_exprs).first()
    return (
        num_rows * len(df.columns) * _BYTES_PER_FIELD + sum(string_bytes)
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes `is_broadcastable`.

    Adaptive query execution (AQE) would also choose a broadcast, but only after shuffling the
    large side of the join. No hint is added if broadcasts are disabled for the session.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def with_bloom_filter_match(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `_may_match`, which is false only for rows with no match in `keys` on its columns.

    Those rows can skip the join shuffle. The keys, whose types must match those in `df`, are
    broadcast as a Bloom filter of bounded size, so the false positive rate grows with the number
    of keys. All rows pass if broadcasts are disabled for the session. Null keys compare equal.
    """
    if not _is_broadcast_enabled(df):
        return df.withColumn("_may_match", F.lit(True))
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    word = F.pmod(F.shiftright("_hash", 12), F.lit(_BLOOM_FILTER_WORDS)).alias("_word")
    mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom = keys.select(key_hash).groupBy(word).agg(F.bit_or(mask).alias("_bits"))
    probed = (
        df.select("*", key_hash)
        .select("*", word)
        .join(F.broadcast(bloom), "_word", "left")
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.select(*df.columns, may_match.alias("_may_match"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    min_size: int = 1,
    needed_anyway: Column | None = None,
    **aggs: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Groups are partially aggregated before the shuffle. If the result is too large to broadcast,
    the join is salted with a hash of the `spread_by` column, and AQE splits any partition that is
    still skewed. Groups with fewer than `min_size` rows are excluded from the join and get null
    aggregates. Most of their rows also skip the shuffle. Null keys compare equal. Scans `df` up
    to three times.

    If `needed_anyway` is given, rows of those small groups may be dropped unless they satisfy it.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS)))
    # Track each group's salts in a bitmask so that only large groups are replicated many times.
    groups = checkpoint(
        salted.groupBy(*keys)
        .agg(
            F.count("*").alias("_size"),
            F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        .filter(F.col("_size") >= min_size)
        .withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        .filter(F.bit_get("_salts", "_salt") == 1)
        .drop("_size", "_salts")
    )
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = F.struct(*keys, "_salt").alias("_key")

    def join_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.select("*", join_key).join(
            right.select(join_key, *aggs), "_key", "left"
        )
        return joined.select(*df.columns, *aggs)

    if is_broadcastable(groups):
        return join_aggregates(salted, F.broadcast(groups))
    if min_size == 1:
        return join_aggregates(salted, groups)
    probed = with_bloom_filter_match(salted, groups.select(*keys))
    may_match = F.col("_may_match")
    if needed_anyway is not None:
        return join_aggregates(probed.filter(may_match | needed_anyway), groups)
    unmatched = probed.filter(~may_match).select(*df.columns)
    return join_aggregates(probed.filter(may_match), groups).unionByName(
        unmatched, allowMissingColumns=True
    )
