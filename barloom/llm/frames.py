"""Helpers for checkpointing, sampling and joining intermediate DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import checkpoint, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SALTS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up its upstream shuffle files.

    Otherwise, each shuffle keeps a copy of the corpus on disk until garbage collection happens to
    run.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # Spark reads this setting at DataFrame creation, so create a new one with `select`.
        return checkpoint(df.select("*"))


def seeded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample the `size` rows with the lowest `key` hashes, independent of partitioning."""
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Prefilter with a generous margin so the final task need not merge `size` rows per partition.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash, key).limit(size)
    )


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))


def salt_bitmask(salt_by: str) -> Column:
    """Aggregate a group's salt values into the `salts` bitmask required by `salted_join`."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    return F.bit_or(bit).alias("salts")


def salted_join(
    df: DataFrame,
    agg_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to group aggregates that include `salt_bitmask`, salting keys to reduce skew."""
    salts = F.filter(
        F.expr(f"sequence(0, {_NUM_SALTS - 1})"), lambda n: F.bit_get("salts", n) == 1
    )
    replicated_df = agg_df.withColumn("salt", F.explode(salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated_df, [*join_keys, "salt"], how)
        .drop("salt")
    )
