"""Test pipeline stages, their exported outputs and the CLI, including failed runs."""

from pathlib import Path

import pandas as pd
import pytest

from barloom import cli
from barloom.plans import exports
from tests.made_up import (
    HEADER,
    day,
    star,
    make_star_rows,
    table,
    update,
    write_data_folder,
    write_file,
)


def read_export(export_dir):
    return pd.concat(
        map(pd.read_csv, sorted(Path(export_dir).glob("part-*"))), ignore_index=True
    )


def test_sql_reports_are_exported_in_order_and_overwritten(spark, out):
    tables = star(spark, {"B": [1, 2], "C": [4], "A": [3]})
    sql = "SELECT ticker, count(*) AS n FROM daily_prices JOIN stocks USING (stock_id) GROUP BY 1"
    exports.run_reports(tables, out, {"bars": f"{sql} ORDER BY n DESC, ticker;"})
    assert list(read_export(out.report("bars")).ticker) == ["B", "A", "C"]
    exports.run_reports(tables, out, {"bars": exports.Report(sql, ["ticker"])})
    assert list(read_export(out.report("bars")).ticker) == ["A", "B", "C"]


def test_chart_export_omits_skipped_tables_and_writes_overlays(spark, out):
    tables = star(spark, {"A": [1, 2, 3]})
    companies = table(spark, "companies", [])
    skipped = exports.CHART_VALUES.keys() - {"mean_close"}
    assert list(exports.export_chart_tables(tables, companies, out, skipped)) == [
        "mean_close"
    ]
    row_counts = {
        path.name: len(pd.read_parquet(path)) for path in Path(out.chart("")).iterdir()
    }
    overlay_counts = {
        "return_density": 1000,
        "return_moments": 1,
        "monthly_return_box": 1,
    }
    assert row_counts == {"mean_close": 1, **overlay_counts}


def test_builds_features_from_us_format_dates_without_load_stage(spark, tmp_path, out):
    data_dir = write_data_folder(tmp_path / "data", {"companies": []})
    lines = [f" {day(n):%m/%d/%Y},9,99,1,{10 + n},9,100,zed" for n in range(25)]
    # Add a synthetic row with an invalid date.
    lines.append("02/30/2020,1,1,1,1,1,1,zed")
    Path(out.landing).mkdir(parents=True)
    Path(out.landing, "zed_raw.csv").write_text("\n".join([HEADER, *lines]))
    options = ["--data", data_dir, "--out", out.root, "--date-format", "MM/dd/yyyy"]
    assert cli.main(["run", "clean", "ml", *options]) == 0
    assert sorted(pd.read_parquet(out.featured_bars).trade_date) == list(
        map(day, range(19, 25))
    )
    assert not Path(out.star).exists()


def test_key_findings_list_all_tickers_in_order_across_range_partitions(
    spark, out, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    closes = {f"{letter}{n}": [1 + n % 7] for letter in "Zaé" for n in range(300)}
    findings = exports.export_summary(star(spark, closes), out)["key_findings"].first()
    assert findings.tickers == ", ".join(sorted(closes))
    assert (findings.stock_count, findings.top_close_ticker) == (900, "Z104")


def test_cli_runs_queries_sql_and_streams(spark, tmp_path, capsys):
    data_args = [
        "--data",
        write_data_folder(tmp_path / "data", make_star_rows({"ZED": [1, 2]})),
    ]
    assert cli.main(["list"]) == 0
    assert "top_gains" in capsys.readouterr().out
    assert cli.main(["sql", "SELECT lower(ticker) FROM stocks", *data_args]) == 0
    assert "zed" in capsys.readouterr().out
    assert cli.main(["query", "top_gains", *data_args, "--out", str(tmp_path)]) == 0
    assert list(read_export(tmp_path / "reports" / "top_gains").daily_return_pct) == [
        100
    ]

    write_file(tmp_path / "feed" / "0.parquet", "price_updates", [update(1, 1, 5, 3.0)])
    stream_args = ["--feed", str(tmp_path / "feed"), "--out", str(tmp_path / "live")]
    assert cli.main(["stream", "latest_close", *data_args, *stream_args]) == 0
    assert list(pd.read_parquet(tmp_path / "live" / "latest_close").close_price) == [3]


def test_cli_returns_error_code_and_logs_failed_stage(spark, tmp_path, out, caplog):
    assert cli.main(["run", "data", "--data", str(tmp_path), "--out", out.root]) == 1
    assert "Stage 'ingest' failed" in caplog.text
