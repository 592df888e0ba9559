"""Test late data handling and crash recovery in streaming jobs. The invalid bars are synthetic."""

import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from barloom.operators import cleaning, joins, quality
from barloom.schemas import TABLES
from barloom.sources.keyed_table import KeyedTable
from barloom.streaming.cleaning import CleanBars
from barloom.streaming.feeds import read_feed, replay_as_stream
from barloom.streaming.forecasts import ModelAccuracy
from barloom.streaming.prices import (
    LatestClose,
    LiveFeatures,
    MonthlySummary,
    QualityAlerts,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import day, make_raw_bar, star, table, update, write_file
from tests.measuring import shuffled


def ingest_batch(job, rows, crash=False):
    """Add a file to the job's feed, process all available data and return the output table.

    With `crash`, the first attempt fails after writing its tables, before Spark commits the batch.
    """
    feed_dir = Path(job.folder) / "feed"
    write_file(
        feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", job.feed_table, rows
    )
    feed = read_feed(job.spark, str(feed_dir), TABLES[job.feed_table])
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("power cut")

    if crash:
        with patch.object(job, "store", store_then_fail):
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up(feed)
    job.catch_up(feed)
    return job.table.read()


def test_late_duplicate_with_lower_row_id_retracts_stored_bar(spark, out):
    job = CleanBars(spark, out.root)
    initial_rows = [
        make_raw_bar(10, 0),
        make_raw_bar(11, 1, low="-1"),
        make_raw_bar(12, 2),
        make_raw_bar(13, date="?"),
    ]
    assert collect_sorted_rows(ingest_batch(job, initial_rows), "row_id") == [
        (10,),
        (12,),
    ]
    late_rows = [
        make_raw_bar(1, 0, close="99"),
        make_raw_bar(2, 1),
        make_raw_bar(20, 2),
        make_raw_bar(21, date=None),
    ]
    assert collect_sorted_rows(ingest_batch(job, late_rows, crash=True), "row_id") == [
        (2,),
        (12,),
    ]

    expected_df = cleaning.get_rejected_bars(
        table(spark, "raw_bars", initial_rows + late_rows)
    ).drop("first_row_id")
    assert collect_sorted_rows(job.quarantine.read()) == collect_sorted_rows(
        expected_df
    )
    assert dict(job.failure_counts.read().collect()) == dict(
        zip(cleaning.HARD_RULES, [4, 1, 0, 1])
    )


def test_late_correction_does_not_overwrite_newer_close(spark, out):
    job = LatestClose(star(spark, {"A": [], "B": []}).stocks, out.root)
    ingest_batch(job, [update(1, 1, 5, 10.0), update(2, 2, 5, 20.0)])
    late_rows = [
        update(3, 1, 4, 11.0, hour=9),
        update(4, 2, 5, 21.0),
        update(5, 404, 5, 1.0),
    ]
    latest_df = ingest_batch(job, late_rows, crash=True)
    assert collect_sorted_rows(latest_df, "ticker", "close_price") == [
        ("A", 10),
        ("B", 21),
    ]


def test_monthly_summary_excludes_superseded_versions(spark, out):
    job = MonthlySummary(star(spark, {"A": []}).stocks, out.root)
    ingest_batch(
        job,
        [update(1, 1, 0, 99.0), update(2, 1, 1, 10.0, hour=5), update(3, 1, 30, 7.0)],
    )
    monthly_df = ingest_batch(
        job, [update(4, 1, 0, 20.0), update(5, 1, 1, 77.0)], crash=True
    )
    assert [row[2:] for row in collect_sorted_rows(monthly_df)] == [
        (2, 15, 10, 20, 200),
        (1, 7, 7, 7, 100),
    ]


def test_late_bar_updates_subsequent_features(spark, out):
    job = LiveFeatures(star(spark, {"A": [10] * 19}), out.root)
    initial_rows = [
        update(1, 1, 20, 12.0),
        update(2, 1, 21, 13.0),
        update(3, 1, 18, 99.0),
    ]
    assert collect_sorted_rows(
        ingest_batch(job, initial_rows), "trade_date", "lag_2"
    ) == [(day(20), 10), (day(21), 10)]
    updated_df = ingest_batch(job, [update(4, 1, 19, 11.0, volume=0)], crash=True)
    assert collect_sorted_rows(updated_df, "trade_date", "lag_2") == [
        (day(19), 10),
        (day(21), 11),
    ]


def test_late_bar_retracts_stale_alerts(spark, out):
    job = QualityAlerts(star(spark, {"A": [10]}), out.root)
    initial_alerts = ingest_batch(job, [update(1, 1, 6, 18.0, volume=0)])
    assert initial_alerts.count() == 3
    remaining_alerts = ingest_batch(job, [update(2, 1, 3, 14.0)], crash=True)
    assert collect_sorted_rows(remaining_alerts) == [
        ("A", day(6), quality.ZERO_VOLUME, day(3))
    ]


@pytest.mark.parametrize("kind", [QualityAlerts, LiveFeatures, CleanBars])
def test_single_stock_batch_reads_one_bucket_per_state_table(
    spark, out, kind, monkeypatch
):
    stock_ids = range(1, 201)
    if kind is CleanBars:
        job, state_tables = CleanBars(spark, out.root), {"first_copies"}
        initial_rows = [make_raw_bar(n, ticker=f"T{n}") for n in stock_ids]
        new_row = make_raw_bar(0, ticker="T7")
    else:
        history = star(spark, {f"T{n}": [10] * 30 for n in stock_ids})
        job, state_tables = kind(history, out.root), {"history", "winners"}
        initial_rows = [update(n, n, 30, 11.0) for n in stock_ids]
        new_row = update(0, 7, 31, 99.0)
    ingest_batch(job, initial_rows)

    original_read = KeyedTable.read
    scanned_buckets = set()

    def read_and_record_buckets(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_buckets.update(
            tuple(path.split("/")[-4::2]) for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_record_buckets)
    ingest_batch(job, [new_row])
    assert sorted(
        name for name, _ in scanned_buckets if name in state_tables
    ) == sorted(state_tables)
    assert not Path(job.folder, "checkpoint", "state").exists()


def test_retried_batch_is_counted_once(spark, out):
    job = ModelAccuracy(spark, out.root)
    ingest_batch(
        job, [(1, "m", 1, day(4), 1, 1, None), (2, "m", 1, day(400), 0, 1, None)]
    )
    weekly_df = ingest_batch(
        job, [(3, "m", 1, day(8), 1, 0, None), (4, "m", 1, day(8), None, 0, 0.5)], True
    )
    assert collect_sorted_rows(weekly_df)[0] == ("m", day(4), 1, 0, 1, 0, 0.5)


def test_replay_is_processed_exactly_once_in_multiple_batches(spark, out):
    forecast_log = table(
        spark, "forecast_log", [(n, "m", 1, day(0), 1, 1, None) for n in range(300)]
    )
    query = ModelAccuracy(spark, out.root).start(
        replay_as_stream(forecast_log, f"{out.root}/feed")
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and min(batch_sizes) > 0 and sum(batch_sizes) == 300
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics

    restarted_job = ModelAccuracy(spark, out.root)
    restarted_job.catch_up(replay_as_stream(forecast_log, f"{out.root}/feed"))
    assert collect_sorted_rows(restarted_job.table.read(), "tp") == [(300,)]


def test_replay_preserves_all_rows_without_shuffle(spark, out):
    with shuffled(spark) as shuffle_metrics:
        replay_as_stream(spark.range(1000, numPartitions=2), out.root)
    assert shuffle_metrics["rows"] <= 2
    assert collect_sorted_rows(spark.read.parquet(out.root)) == [
        (n,) for n in range(1000)
    ]


def test_large_batches_shuffle_raw_text_only_on_write(spark, out, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng, num_digits = random.Random(0), 4000

    def make_wide_bar(row_id, day_index, **fields):
        price = "1." + "".join(rng.choices("0123456789", k=num_digits))
        return make_raw_bar(row_id, day_index, adj_close=price, **fields)

    initial_rows = [
        make_wide_bar(10, 0, low="-1"),
        make_wide_bar(11, 1),
        *(make_wide_bar(100 + n, n) for n in range(1, 300)),
    ]
    late_rows = [
        make_wide_bar(1, 0),
        make_wide_bar(2, 1, close="99"),
        *(make_wide_bar(500 + n, n) for n in range(299, 600)),
    ]
    job = CleanBars(spark, out.root)
    with shuffled(spark) as shuffle_metrics:
        ingest_batch(job, initial_rows)
        cleaned_df = ingest_batch(job, late_rows)
    assert shuffle_metrics["bytes"] < 1.5 * num_digits * len(initial_rows + late_rows)

    raw_df = table(spark, "raw_bars", initial_rows + late_rows)
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        cleaning.filter_valid_bars(cleaning.validate_deduped_bars(raw_df))
    )
    assert collect_sorted_rows(job.quarantine.read(), "row_id") == [
        (2,),
        (10,),
        (11,),
        (101,),
        (799,),
    ]
    assert dict(job.failure_counts.read().collect()) == dict(
        zip(cleaning.HARD_RULES, [4, 0, 0, 1])
    )


def count_files_per_bucket(spark, out, job_class):
    """Ingest one multi-stock batch and return the distinct file counts of the table's buckets."""
    stock_ids = range(1, 201)
    job = job_class(star(spark, {f"T{n}": [] for n in stock_ids}).stocks, out.root)
    output_df = ingest_batch(job, [update(n, n, 0, 10.0) for n in stock_ids])
    assert output_df.count() == len(stock_ids)
    return set(Counter(Path(path).parent for path in output_df.inputFiles()).values())


def test_monthly_summary_batch_writes_one_file_per_bucket(spark, out):
    assert count_files_per_bucket(spark, out, MonthlySummary) == {1}


def test_latest_close_batch_writes_one_file_per_bucket(spark, out):
    assert count_files_per_bucket(spark, out, LatestClose) == {1}
