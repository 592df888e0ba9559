"""Queries that clean raw bars, audit data quality, and load the result into a star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.parsing import ISO_DATE
from barloom.operators import cleaning, quality
from barloom.plans import preparation
from barloom.queries.common import round_half_even_sql, resolve_output_layout, strip_sql
from barloom.queries.ingest import SCAN_RAW_CSV_SQL
from barloom.schemas import FACT_VALUES, RAW_PRICES, RAW_VALUES, STOCKS
from barloom.session import checkpoint
from barloom.sources.outputs import write_stage
from barloom.sources.raw_csv import scan_archive
from barloom.sources.tables import read_table


def _read_validated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_deduped_bars(read_table(spark, data_dir, "raw_bars"))


def _parse_number_sql(column: str) -> str:
    trimmed = strip_sql(column)
    is_decimal = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    number = f"try_cast({trimmed} AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({number}), {number}, NULL)"


_TYPED_SQL = rf"""
SELECT row_id, source_file, raw.ticker AS raw_ticker, raw.date AS raw_date,
       if(regexp_full_match({strip_sql("raw.date")}, '\d{{4}}-\d\d-\d\d')
          AND {strip_sql("raw.date")} >= '0001', try_cast({strip_sql("raw.date")} AS DATE), NULL)
           AS date,
       {", ".join(f"{_parse_number_sql(price)} AS {price}" for price in RAW_PRICES)},
       try_cast(trunc({_parse_number_sql("volume")}) AS BIGINT) AS volume,
       nullif(upper({strip_sql("raw.ticker")}), '') AS ticker
FROM raw_bars AS raw
"""

_VALIDATED_BARS_SQL = f"""
SELECT *, min(row_id) OVER (PARTITION BY source_file, ticker, date) AS lowest_id,
       CASE WHEN row_id > lowest_id THEN 'duplicate_ticker_date'
            WHEN ticker IS NULL OR date IS NULL OR volume IS NULL
                 OR open + high + low + close + adj_close IS NULL THEN 'null_required_values'
            WHEN least(open, high, low, close, adj_close) <= 0 THEN 'negative_or_zero_prices'
            WHEN least(open, close) < low OR greatest(open, close) > high
                 THEN 'price_relationship_invariants' END AS reject_reason
FROM ({_TYPED_SQL})
"""

VALID_BARS_SQL = f"""
SELECT row_id, source_file, date, open, high, low, close, adj_close, volume, ticker
FROM ({_VALIDATED_BARS_SQL}) WHERE reject_reason IS NULL
"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the raw bars, drop invalid rows, and add the company name."""
    raw_df = read_table(spark, data_dir, "raw_bars")
    return cleaning.clean_bars(raw_df, read_table(spark, data_dir, "companies"))


CLEAN_BARS_SQL = f"""
SELECT kept.*, coalesce(company_name, 'Unknown Company') AS company_name
FROM ({VALID_BARS_SQL}) AS kept LEFT JOIN companies USING (ticker)
"""


def clean_with_date_formats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = (ISO_DATE, "MM/DD/YYYY"),
) -> DataFrame:
    """Write cleaned bars and both quality reports, accepting ISO or MM/DD/YYYY dates by default."""
    out = resolve_output_layout(spark, out_dir, "clean")
    raw_df, companies = (
        read_table(spark, data_dir, name) for name in ("raw_bars", "companies")
    )
    return preparation.clean_raw_bars(raw_df, companies, out, date_formats).select(
        "row_id",
        "source_file",
        "date",
        "date_format",
        *RAW_VALUES,
        "ticker",
        "company_name",
    )


CLEAN_WITH_DATE_FORMATS_SQL = rf"""
WITH respelled AS (
    SELECT * REPLACE (regexp_replace({strip_sql("date")}, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\1-\2')
                      AS date),
           if(contains(date, '/'), 'MM/DD/YYYY', 'YYYY-MM-DD') AS date_format
    FROM raw_bars
), cleaned AS (WITH raw_bars AS (FROM respelled) {CLEAN_BARS_SQL})
SELECT row_id, source_file, date, date_format, {", ".join(RAW_VALUES)}, ticker, company_name
FROM cleaned JOIN (SELECT row_id, date_format FROM respelled) USING (row_id)
"""


def clean_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the archived raw files, then write the cleaned bars and both quality reports."""
    out = resolve_output_layout(spark, out_dir, "clean")
    scan = scan_archive(read_table(spark, data_dir, "raw_files"))
    companies = read_table(spark, data_dir, "companies")
    return preparation.clean_raw_files(scan, companies, out).drop(
        "row_id", "date_format"
    )


CLEAN_RAW_FILES_SQL = f"""
WITH raw_bars AS (SELECT row_no AS row_id, * FROM ({SCAN_RAW_CSV_SQL}))
SELECT * EXCLUDE (row_id) FROM ({CLEAN_BARS_SQL})
"""


def rejected_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw bars rejected by cleaning and return each with its first failed rule."""
    out = resolve_output_layout(spark, out_dir, "quarantine")
    raw_df = read_table(spark, data_dir, "raw_bars")
    return preparation.quarantine_rejected_bars(raw_df, out).select(
        "row_id",
        "source_file",
        F.col("ticker").alias("raw_ticker"),
        F.col("date").alias("raw_date"),
        "reject_reason",
        "first_row_id",
    )


REJECTED_BARS_SQL = f"""
SELECT row_id, source_file, raw_ticker, raw_date, reject_reason,
       nullif(lowest_id, row_id) AS first_row_id
FROM ({_VALIDATED_BARS_SQL}) WHERE reject_reason IS NOT NULL
"""


def audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows evaluated and rejected by each hard rule, per source file."""
    return quality.audit_by_file(_read_validated_bars(spark, data_dir))


AUDIT_BY_FILE_SQL = f"""
WITH steps AS (
    SELECT source_file, list_position({list(cleaning.HARD_RULES)}, reject_reason) AS failed_at,
           unnest({list(cleaning.HARD_RULES)}) AS check_name, unnest([1, 2, 3, 4]) AS step
    FROM ({_VALIDATED_BARS_SQL})
)
SELECT source_file, check_name, count(*) FILTER (coalesce(failed_at, 4) >= step) AS rows_evaluated,
       count(*) FILTER (failed_at = step) AS rows_failed,
       if(step = 1, 'drop_duplicates', 'drop_rows') AS action
FROM steps GROUP BY source_file, check_name, step
UNION ALL
SELECT DISTINCT source_file, 'schema_required_columns_present', 8, 0, 'raise_if_missing' FROM steps
"""


def flag_suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars with zero volume, a price move over 50%, or a date gap over five days."""
    valid_df = cleaning.filter_valid_bars(_read_validated_bars(spark, data_dir))
    return quality.get_suspect_bars(
        checkpoint(valid_df.select(*quality.ADVISORY_INPUT_COLUMNS))
    )


_FLAGS_SQL = f"""
SELECT row_id, ticker, date,
       abs(close - lag(close) OVER series) / lag(close) OVER series * 100 AS move_pct,
       (date - lag(date) OVER series)::INT AS gap_days, volume = 0 AS zero_volume,
       coalesce(move_pct > 50, false) AS extreme_return, coalesce(gap_days > 5, false) AS date_gap
FROM ({VALID_BARS_SQL}) WINDOW series AS (PARTITION BY ticker ORDER BY date, row_id)
"""

FLAG_SUSPECT_BARS_SQL = (
    f"FROM ({_FLAGS_SQL}) WHERE zero_volume OR extreme_return OR date_gap"
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw bars against the five hard rules and three advisory rules."""
    return quality.validation_report(checkpoint(_read_validated_bars(spark, data_dir)))


_RULES_SQL = ", ".join(
    f"('{n}', '{act}', $${desc}$$)" for n, (act, desc) in quality.RULES.items()
)

VALIDATION_REPORT_SQL = f"""
WITH flags AS ({_FLAGS_SQL}), counts AS (
    SELECT check_name, rows_evaluated, rows_failed FROM ({AUDIT_BY_FILE_SQL})
    UNION ALL SELECT 'zero_volume_days', 1, zero_volume::INT FROM flags
    UNION ALL SELECT 'extreme_daily_returns_gt_50pct', 1, extreme_return::INT FROM flags
              WHERE gap_days IS NOT NULL
    UNION ALL SELECT 'date_gap_above_5_calendar_days', 1, date_gap::INT FROM flags
              WHERE gap_days IS NOT NULL
)
SELECT check_name, coalesce(sum(rows_evaluated), 0)::BIGINT AS rows_evaluated,
       coalesce(sum(rows_failed), 0)::BIGINT AS rows_failed, action, description
FROM (VALUES {_RULES_SQL}) AS rules(check_name, action, description)
LEFT JOIN counts USING (check_name) GROUP BY ALL
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, mean close and mean volume of cleaned bars per ticker."""
    return quality.quality_report(
        cleaning.filter_valid_bars(_read_validated_bars(spark, data_dir))
    )


QUALITY_REPORT_SQL = f"""
SELECT ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       {round_half_even_sql("avg(close)", 2)} AS avg_close,
       round_even(avg(volume), 0)::BIGINT AS avg_volume
FROM ({VALID_BARS_SQL}) GROUP BY ticker
"""


def approx_raw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and bars in the raw data, per month."""
    return quality.approx_raw_coverage(read_table(spark, data_dir, "raw_bars"))


def load_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and load raw bars into a new, validated star schema; return the fact-dimension join."""
    out = resolve_output_layout(spark, out_dir, "load")
    write_stage(clean_bars(spark, data_dir), out.cleaned_bars)
    star = preparation.load_star_schema(
        spark, read_table(spark, data_dir, "companies"), out
    )
    return star.bars().select("price_id", *STOCKS.names, "trade_date", *FACT_VALUES)


LOAD_STAR_SCHEMA_SQL = f"""
WITH loaded AS (
    FROM ({VALID_BARS_SQL}) QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, date)
)
SELECT row_number() OVER (ORDER BY ticker, date) AS price_id,
       dense_rank() OVER (ORDER BY ticker) AS stock_id, ticker,
       coalesce(company_name, 'Unknown Company') AS company_name,
       coalesce(sector, 'Unknown') AS sector, date AS trade_date, open AS open_price,
       high AS high_price, low AS low_price, close AS close_price, adj_close AS adjusted_close,
       volume
FROM loaded LEFT JOIN companies USING (ticker)
"""
