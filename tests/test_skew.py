"""Test that a hot key with half of all rows is spread across partitions without data loss."""

import pytest
from pyspark.sql import functions as F

from barloom.operators import (
    cleaning,
    evaluation,
    ingest,
    joins,
    lookups,
    quality,
    star,
    updates,
)
from barloom.schemas import PRICE_UPDATES, RAW_BARS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import VENDOR_BARS, day, make_raw_bar, update, values
from tests.measuring import shuffled

NUM_ROWS = 40_000


@pytest.fixture
def rows(spark, configure):
    """Return rows with `key` HOT for even ids; disable auto-broadcast and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def fill_from_template(rows, schema, template, **columns):
    literals = dict(zip(schema.names, map(F.lit, template), strict=True))
    return rows.withColumns(
        literals | {name: F.col(source) for name, source in columns.items()}
    )


def count_rows_per_partition(df):
    return df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()


def test_group_aggregates_match_null_keys_and_skip_small_groups(rows):
    nullable_df = rows.withColumn("key", F.nullif("key", F.lit("HOT")))
    result_df = joins.with_group_aggregates(
        nullable_df, ["key"], "id", min_size=2, highest=F.max("id")
    )
    assert collect_sorted_rows(result_df.groupBy("highest").count()) == [
        (None, NUM_ROWS / 2),
        (NUM_ROWS - 2, NUM_ROWS / 2),
    ]


def test_broadcasts_only_tables_within_size_limit(rows, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    small_df = rows.where("id < 100")
    long_keys_df = small_df.withColumn("key", F.repeat("key", 100))
    for right_df, should_broadcast in (
        (small_df, True),
        (long_keys_df, False),
        (rows, False),
    ):
        plan = get_physical_plan(rows.join(joins.broadcast_if_small(right_df), "id"))
        assert ("BroadcastHashJoin" in plan) == should_broadcast


def test_same_ticker_and_date_in_many_files_is_spread_across_partitions(rows):
    files_df = rows.withColumn("name", F.col("id").cast("string"))
    raw_df = fill_from_template(
        files_df, RAW_BARS, make_raw_bar(0), row_id="id", source_file="name"
    )
    flagged_df = quality.with_advisory_flags(
        cleaning.filter_valid_bars(cleaning.validate_deduped_bars(raw_df))
    )
    partition_sizes = count_rows_per_partition(flagged_df.where("gap_days = 0"))
    assert partition_sizes.sum() == NUM_ROWS - 1
    assert partition_sizes.max() < partition_sizes.sum() / 3


def test_hot_key_duplicates_are_spread_across_partitions(rows):
    raw_df = fill_from_template(
        rows, RAW_BARS, make_raw_bar(0), row_id="id", ticker="key"
    )
    partition_sizes = count_rows_per_partition(cleaning.get_rejected_bars(raw_df))
    assert partition_sizes.sum() == NUM_ROWS / 2 - 1
    assert partition_sizes.max() < partition_sizes.sum() / 3


def test_single_model_roc_curve_is_spread_across_partitions(rows):
    forecast_log = rows.selectExpr("'m' AS model", "id % 2 AS label", "id AS score")
    partition_sizes = count_rows_per_partition(evaluation.roc_curve(forecast_log))
    assert partition_sizes.sum() == NUM_ROWS + 1
    assert partition_sizes.max() < partition_sizes.sum() / 3


def ingested(rows):
    vendor_df = fill_from_template(
        rows, VENDOR_BARS, (0, "", day(0), *values(1.0)), row_id="id", symbol="key"
    )
    return (
        ingest.ingest_bars(vendor_df, rows.select(rows.key.alias("ticker"))),
        NUM_ROWS,
    )


def named(rows):
    companies = rows.selectExpr("string(id) AS ticker", "'Ltd.' AS company_name")
    return (
        lookups.attach_company(rows.withColumnRenamed("key", "ticker"), companies),
        NUM_ROWS,
    )


def unknown_updates(rows):
    keyed_df = rows.withColumn("stock", -1 - F.col("id") * (F.col("id") % 2))
    updates_df = fill_from_template(
        keyed_df, PRICE_UPDATES, update(0, 0, 0, 1.0), update_id="id", stock_id="stock"
    )
    return (
        updates.rejected_updates(updates_df, rows.toDF("stock_id", "ticker")),
        NUM_ROWS,
    )


def repeats(rows):
    cleaned_df = rows.toDF("row_id", "ticker").withColumn("date", F.lit(day(0)))
    loadable_df = cleaned_df.where("row_id = 0 OR ticker <> 'HOT'").withColumn(
        "copies", F.lit(2)
    )
    return star.get_cross_file_duplicates(cleaned_df, loadable_df), NUM_ROWS / 2 - 1


@pytest.mark.parametrize("join", [ingested, named, unknown_updates, repeats])
def test_aqe_splits_skewed_partitions_in_lookup_joins(rows, configure, join):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    joined_df, expected_count = join(rows)
    assert len(joined_df.toArrow()) == expected_count
    assert "skew=true" in get_physical_plan(joined_df)


def test_valid_unique_bars_are_not_shuffled_as_full_rows(
    spark, rows, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    digits = [F.abs(F.xxhash64("id", F.lit(n))).cast("string") for n in range(10)]
    columns = {
        "name": F.when(F.col("id") >= 100, F.col("id").cast("string")),
        "price": F.when(F.col("id") != 500, F.concat(F.lit("1."), *digits)),
    }
    column_mapping = {"row_id": "id", "ticker": "name", "adj_close": "price"}
    raw_df = fill_from_template(
        rows.withColumns(columns), RAW_BARS, make_raw_bar(0), **column_mapping
    )
    with shuffled(spark) as shuffle_metrics:
        rejected = collect_sorted_rows(
            cleaning.get_rejected_bars(raw_df),
            "row_id",
            "reject_reason",
            "first_row_id",
        )
    duplicates = [(n, cleaning.DUPLICATE, 0) for n in range(1, 100)]
    assert rejected == [
        (0, cleaning.INCOMPLETE, None),
        *duplicates,
        (500, cleaning.INCOMPLETE, None),
    ]
    assert shuffle_metrics["bytes"] < 100 * NUM_ROWS
