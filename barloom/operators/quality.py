"""Audits of the cleaning rules, and advisory rules that flag a bar without dropping it.

`validated` is the output of `cleaning.validate_deduped_bars`, and `valid_bars` is the output of
`cleaning.filter_valid_bars`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_change, round_half_even
from barloom.functions.parsing import parse_date
from barloom.functions.reshape import as_rows
from barloom.functions.statistics import total
from barloom.functions.text import normalize_ticker
from barloom.operators.cleaning import (
    BAD_RANGE,
    DUPLICATE,
    HARD_RULES,
    INCOMPLETE,
    NONPOSITIVE,
    filter_valid_bars,
)
from barloom.operators.ordering import with_previous_row
from barloom.schemas import RAW_FIELDS

SCHEMA_RULE = "schema_required_columns_present"

# Advisory rule names as shown in reports, and the thresholds embedded in those names.
ZERO_VOLUME = "zero_volume_days"
EXTREME_RETURN = "extreme_daily_returns_gt_50pct"
DATE_GAP = "date_gap_above_5_calendar_days"
MAX_MOVE_PCT = 50.0
MAX_GAP_DAYS = 5
ADVISORY_INPUT_COLUMNS = ("row_id", "ticker", "date", "close", "volume")

# Rule name -> (action on failure, description).
RULES = {
    SCHEMA_RULE: (
        "raise_if_missing",
        "A file needs all eight columns; this counts columns.",
    ),
    DUPLICATE: (
        "drop_duplicates",
        "A file may hold a ticker and date once; the first row stays.",
    ),
    INCOMPLETE: (
        "drop_rows",
        "Ticker, date, the five prices and volume must all be readable.",
    ),
    NONPOSITIVE: ("drop_rows", "Each of the five prices must be above zero."),
    BAD_RANGE: (
        "drop_rows",
        "The day's low and high must enclose its open and its close.",
    ),
    ZERO_VOLUME: (
        "flag_only",
        "Nothing was traded, which points to a halt or a filled-in bar.",
    ),
    EXTREME_RETURN: (
        "flag_only",
        "The close moved by over 50%, as at a split or a wrong print.",
    ),
    DATE_GAP: (
        "flag_only",
        "The ticker's previous bar is over five days old; some may be lost.",
    ),
}

_AUDIT_COLUMNS = (
    "check_name",
    "rows_evaluated",
    "rows_failed",
    "action",
    "description",
)

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def flag_zero_volume(volume: Column) -> Column:
    """Return whether the volume is zero."""
    return volume == 0


def flag_extreme_returns(return_pct: Column, threshold: float = MAX_MOVE_PCT) -> Column:
    """Return whether the absolute return is strictly above `threshold`; false if it is null."""
    return F.coalesce(F.abs(return_pct) > threshold, F.lit(False))


def flag_date_gaps(gap_days: Column, threshold: int = MAX_GAP_DAYS) -> Column:
    """Return whether the gap since the previous bar exceeds `threshold` days; false if null."""
    return F.coalesce(gap_days > threshold, F.lit(False))


def _build_audit_rows(counts: dict[str, tuple[Column, Column]]) -> Column:
    """Build one audit row per rule from its evaluated and failed row counts."""
    rows = [
        (rule, evaluated.cast("long"), failed.cast("long"), *RULES[rule])
        for rule, (evaluated, failed) in counts.items()
    ]
    return as_rows(_AUDIT_COLUMNS, rows)


def _count_failures_by_file(validated: DataFrame) -> DataFrame:
    return validated.groupBy("source_file").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - 1).alias(DUPLICATE),
        *[
            F.count_if(F.col("reject_reason") == rule).alias(rule)
            for rule in HARD_RULES[1:]
        ],
    )


def _build_hard_rule_audit_rows(file_count: Column) -> Column:
    """Build the hard-rule audit rows. Each rule evaluates only rows that passed earlier rules."""
    counts = {SCHEMA_RULE: (file_count * len(RAW_FIELDS), F.lit(0))}
    remaining = F.col("raw_rows")
    for rule in HARD_RULES:
        counts[rule] = (remaining, F.col(rule))
        remaining = remaining - F.col(rule)
    return _build_audit_rows(counts)


def audit_by_file(validated: DataFrame) -> DataFrame:
    """Return five rows per file, with the number of rows each hard rule evaluated and dropped."""
    audit = _count_failures_by_file(validated).select(
        "source_file", _build_hard_rule_audit_rows(F.lit(1))
    )
    return audit.drop("description")


def with_advisory_flags(valid_bars: DataFrame) -> DataFrame:
    """Return each bar's absolute return and gap since the ticker's previous bar, and three flags.

    A ticker's dates can be duplicated across any number of files, so its row count is not bounded
    by the date range.
    """
    bars = valid_bars.select(*ADVISORY_INPUT_COLUMNS)
    move_pct = F.abs(percent_change(F.col("close"), F.col("previous.close")))
    gap_days = F.datediff("date", "previous.date")
    return with_previous_row(bars, "ticker", ["date", "row_id"], ["close"]).select(
        "row_id",
        "ticker",
        "date",
        move_pct.alias("move_pct"),
        gap_days.alias("gap_days"),
        flag_zero_volume(F.col("volume")).alias("zero_volume"),
        flag_extreme_returns(move_pct).alias("extreme_return"),
        flag_date_gaps(gap_days).alias("date_gap"),
    )


def get_suspect_bars(valid_bars: DataFrame) -> DataFrame:
    """Return the valid bars that fail at least one advisory rule."""
    is_flagged = F.col("zero_volume") | F.col("extreme_return") | F.col("date_gap")
    return with_advisory_flags(valid_bars).filter(is_flagged)


def validation_report(validated: DataFrame) -> DataFrame:
    """Return one dataset-wide row for each of the eight rules. Reads `validated` repeatedly."""
    totals = [total(name).alias(name) for name in ("raw_rows", *HARD_RULES)]
    hard_totals = _count_failures_by_file(validated).agg(
        F.count("*").alias("files"), *totals
    )
    advisory_totals = with_advisory_flags(filter_valid_bars(validated)).agg(
        F.count("*").alias("bars"),
        F.count("gap_days").alias("later_bars"),
        F.count_if("zero_volume").alias(ZERO_VOLUME),
        F.count_if("extreme_return").alias(EXTREME_RETURN),
        F.count_if("date_gap").alias(DATE_GAP),
    )
    advisory_counts = {
        ZERO_VOLUME: (F.col("bars"), F.col(ZERO_VOLUME)),
        EXTREME_RETURN: (F.col("later_bars"), F.col(EXTREME_RETURN)),
        DATE_GAP: (F.col("later_bars"), F.col(DATE_GAP)),
    }
    hard_rule_rows = hard_totals.select(_build_hard_rule_audit_rows(F.col("files")))
    return hard_rule_rows.unionByName(
        advisory_totals.select(_build_audit_rows(advisory_counts))
    )


def quality_report(valid_bars: DataFrame) -> DataFrame:
    """Return the valid bar count, date range, mean close and mean volume per ticker."""
    return valid_bars.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        round_half_even(F.avg("close"), 2).alias("avg_close"),
        round_half_even(F.avg("volume")).cast("long").alias("avg_volume"),
    )


def approx_raw_coverage(raw: DataFrame) -> DataFrame:
    """Return monthly raw row counts and HLL estimates of distinct tickers and ticker-days."""
    keys = raw.select(
        normalize_ticker("ticker").alias("ticker"), parse_date("date").alias("date")
    )

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)
        )

    return (
        keys.dropna()
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            estimate_distinct("ticker").alias("approx_tickers"),
            estimate_distinct("ticker", "date").alias("approx_bars"),
        )
    )
