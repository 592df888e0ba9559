"""Order-dependent operations on sequences that are too large for one task.

A standard window processes a whole sequence in one task. These operators range-partition the rows
instead. Each partition is processed independently, using a small summary of the preceding ones.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.session import checkpoint, get_compute_partition_count

# Maximum group size for a standard window: about a century of trading days.
MAX_WINDOW_ROWS = 25_000


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `_range`, the range partition ID. Checkpointing pins Spark's randomly sampled bounds."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Distribute ranges round-robin for a window; hash partitioning would skew the tasks."""
    return df.repartitionById(get_compute_partition_count(df.sparkSession), "_range")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column | str
) -> DataFrame:
    """Add an inclusive cumulative sum of each integer amount, in a column named by its keyword.

    `order_by` must have no ties. Only one row of subtotals per partition is collected.
    """
    partitioned = with_range_partition_id(df, order_by)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }

    def get_offset(name: str) -> Column:
        range_ids = range(max(subtotals, default=0))
        increments = [subtotals[i][name] if i in subtotals else 0 for i in range_ids]
        return F.expr(
            f"array({', '.join(map(str, accumulate(increments, initial=0)))})[_range]"
        )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: get_offset(name) + F.sum(value).over(window)
        for name, value in amounts.items()
    }
    return _repartition_by_range_id(partitioned).withColumns(totals).drop("_range")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the column `name` with consecutive row numbers from 1, sorted by `order_by`."""
    return with_running_totals(df, order_by, **{name: F.lit(1)})


def with_previous_row(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the struct `previous` with `order_by` and `value_columns` from the group's previous row.

    `group_key` must not be null and `order_by` must have no ties within a group. Group sizes are
    counted first, so `df` should be stored or checkpointed.
    """
    row = F.struct(*order_by, *value_columns)
    if df.groupBy(group_key).count().filter(F.col("count") > max_window_rows).isEmpty():
        group_window = Window.partitionBy(group_key).orderBy(*order_by)
        return df.withColumn("previous", F.lag(row).over(group_window))

    partitioned = with_range_partition_id(df, [group_key, *order_by])
    # One row per partition: its last row, keyed by the next partition's ID.
    boundaries = (
        partitioned.groupBy("_range")
        .agg(F.max(F.struct(group_key, row.alias("_handed_on"))).alias("last"))
        .select((F.col("_range") + 1).alias("_range"), "last.*")
    )
    local_lag = F.lag(row).over(
        Window.partitionBy("_range", group_key).orderBy(*order_by)
    )
    joined = _repartition_by_range_id(partitioned).join(
        F.broadcast(boundaries), ["_range", group_key], "left"
    )
    return joined.select(
        *df.columns, F.coalesce(local_lag, "_handed_on").alias("previous")
    )
