"""Ingestion queries for vendor data and raw CSV files."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import ingest
from barloom.plans import preparation
from barloom.queries.common import resolve_output_layout, strip_sql
from barloom.schemas import RAW_FIELDS, RAW_PRICES
from barloom.sources import landing, raw_csv
from barloom.sources.tables import read_table, read_vendor_bars, read_watchlist

_REQUESTS_SQL = f"""
SELECT upper({strip_sql("ticker")}) AS ticker, count(*) AS request_count
FROM watchlist WHERE {strip_sql("ticker")} <> '' GROUP BY 1
"""

REQUESTED_BARS_SQL = f"""
SELECT row_id, date, {", ".join(f"if(isnan({p}), NULL, {p}) AS {p}" for p in RAW_PRICES)},
       volume, symbol AS ticker
FROM vendor_bars
WHERE date >= DATE '2018-01-01' AND symbol IN (SELECT ticker FROM ({_REQUESTS_SQL}))
"""


def ingest_vendor_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    start: datetime.date = ingest.DEFAULT_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Write one raw CSV per requested ticker to the landing zone and read the bars back."""
    layout = resolve_output_layout(spark, out_dir, "ingest")
    watchlist = read_watchlist(spark, data_dir, tickers)
    preparation.ingest_vendor_bars(
        read_vendor_bars(spark, data_dir), watchlist, layout, start, end
    )
    return landing.read_landed_bars(spark, layout.landing)


INGEST_VENDOR_BARS_SQL = f"SELECT * EXCLUDE (row_id) FROM ({REQUESTED_BARS_SQL})"


def download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendor data coverage for each requested ticker, flagging those with no rows."""
    watchlist = read_watchlist(spark, data_dir)
    return ingest.download_coverage(read_vendor_bars(spark, data_dir), watchlist)


DOWNLOAD_COVERAGE_SQL = f"""
SELECT ticker, request_count, count(date) AS row_count, min(date) AS first_date,
       max(date) AS last_date, if(count(date) = 0, 'empty', 'ok') AS status
FROM ({_REQUESTS_SQL}) LEFT JOIN ({REQUESTED_BARS_SQL}) USING (ticker)
GROUP BY ticker, request_count
"""


def _split_csv_fields_sql(line: str) -> str:
    fields = f"""regexp_extract_all(',' || {line}, ',((?:"[^"]*"|[^,])*)', 1)"""
    unquoted = """if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)"""
    return f"[{unquoted} FOR field IN {fields}]"


_RAW_FILES_SQL = rf"""
SELECT file_name,
       [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
        IF line <> ''] AS lines,
       [regexp_replace(lower({strip_sql("name")}), '^adj close$', 'adj_close')
        FOR name IN {_split_csv_fields_sql("coalesce(lines[1], '')")}] AS header
FROM raw_files WHERE ends_with(file_name, '_raw.csv')
"""


def scan_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the archived raw files into one table of strings, matching columns by name."""
    layout = resolve_output_layout(spark, out_dir, "scan")
    scan = raw_csv.scan_archive(read_table(spark, data_dir, "raw_files"))
    preparation.report_refused_files(scan.refused, layout)
    return scan.records()


SCAN_RAW_CSV_SQL = f"""
WITH numbered AS (
    SELECT file_name, header, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
    FROM ({_RAW_FILES_SQL}) WHERE list_has_all(header, {list(RAW_FIELDS)})
), records AS (SELECT *, {_split_csv_fields_sql("line")} AS fields FROM numbered WHERE row_no > 0)
SELECT file_name AS source_file, row_no,
       {", ".join(f"nullif(fields[list_position(header, '{n}')], '') AS {n}" for n in RAW_FIELDS)}
FROM records
"""


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in each archived raw file to detect schema drift."""
    return raw_csv.check_headers(read_table(spark, data_dir, "raw_files"))


REQUIRE_COLUMNS_SQL = f"""
SELECT file_name, list_has_all(header, {list(RAW_FIELDS)}) AS accepted,
       coalesce(array_to_string([n FOR n IN {list(RAW_FIELDS)} IF n NOT IN header], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF n NOT IN {("", *RAW_FIELDS)}], ','), '')
           AS extra_columns
FROM ({_RAW_FILES_SQL})
"""
