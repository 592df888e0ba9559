"""Hard data quality rules that determine whether a raw bar is kept or rejected.

A row's reject reason is the first rule it fails. Deduplication runs before value validation, so
if the first occurrence is invalid, a valid later duplicate is dropped too. Rows are not
deduplicated across source files.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import (
    ISO_ONLY,
    date_format_index,
    parse_date,
    parse_number,
    parse_volume,
)
from barloom.functions.text import normalize_ticker
from barloom.operators.ingest import require_columns
from barloom.operators.joins import with_group_aggregates
from barloom.operators.lookups import attach_company
from barloom.schemas import RAW_BARS, RAW_FIELDS, RAW_PRICES, RAW_VALUES, TYPED_BARS

# Rule names as they appear in reports, in evaluation order.
DUPLICATE = "duplicate_ticker_date"
INCOMPLETE = "null_required_values"
NONPOSITIVE = "negative_or_zero_prices"
BAD_RANGE = "price_relationship_invariants"
HARD_RULES = (DUPLICATE, INCOMPLETE, NONPOSITIVE, BAD_RANGE)

# Rows that match on these columns are duplicates; nulls compare equal.
DEDUPE_KEY = ("source_file", "ticker", "date")


def is_incomplete(fields: Sequence[str] = RAW_FIELDS) -> Column:
    """Return whether any of the fields is null."""
    return reduce(operator.or_, map(F.isnull, fields))


def has_nonpositive_price(price_cols: Sequence[str] = RAW_PRICES) -> Column:
    """Return whether any of the five prices is zero or negative."""
    return F.least(*price_cols) <= 0


def has_bad_range(price_cols: Sequence[str] = RAW_PRICES) -> Column:
    """Return whether the open or the close is outside the low-high range."""
    open_price, high, low, close_price, _ = map(F.col, price_cols)
    return ~(open_price.between(low, high) & close_price.between(low, high))


def value_reject_reason() -> Column:
    """Return the first row-level rule that a typed bar fails, or null if it passes them all."""
    return (
        F.when(is_incomplete(), INCOMPLETE)
        .when(has_nonpositive_price(), NONPOSITIVE)
        .when(has_bad_range(), BAD_RANGE)
    )


def coerce_types(raw: DataFrame, date_formats: Sequence[str] = ISO_ONLY) -> DataFrame:
    """Parse the eight string fields of raw bars, keeping the originals in the `raw` struct."""
    return require_columns(raw, RAW_BARS.names).select(
        "row_id",
        "source_file",
        parse_date("date", date_formats).alias("date"),
        *[parse_number(name).alias(name) for name in RAW_PRICES],
        parse_volume("volume").alias("volume"),
        normalize_ticker("ticker").alias("ticker"),
        F.struct(*RAW_FIELDS).alias("raw"),
    )


def dedupe_bars(
    typed: DataFrame,
    key: Sequence[str] = DEDUPE_KEY,
    values: Sequence[str] = RAW_VALUES,
) -> DataFrame:
    """Keep the bar with the lowest `row_id` per key, with the key's row count in `copies`.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    return typed.groupBy(*key).agg(
        F.min("row_id").alias("row_id"),
        *[F.min_by(name, "row_id").alias(name) for name in values],
        F.count("*").alias("copies"),
    )


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Drop typed bars with a null in any of the eight fields."""
    return typed.filter(~is_incomplete())


def drop_nonpositive(complete_bars: DataFrame) -> DataFrame:
    """Keep the complete bars whose five prices are all positive."""
    return complete_bars.filter(~has_nonpositive_price())


def drop_bad_ranges(complete_bars: DataFrame) -> DataFrame:
    """Keep the complete bars whose open and close are within the low-high range, inclusive."""
    return complete_bars.filter(~has_bad_range())


def validate_deduped_bars(
    raw: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Deduplicate raw bars, keeping the first, and add `copies`, `format_no` and `reject_reason`.

    The cleaned bars and all audit counts are derived from this table.
    """
    typed = coerce_types(raw, date_formats)
    with_format = typed.withColumn(
        "format_no", date_format_index("raw.date", date_formats)
    )
    deduped = dedupe_bars(with_format, values=(*RAW_VALUES, "format_no"))
    return deduped.withColumn("reject_reason", value_reject_reason())


def filter_valid_bars(validated: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the validated bars that pass every rule, with any `extra_cols`."""
    return validated.filter(F.isnull("reject_reason")).select(
        *TYPED_BARS.names, *extra_cols
    )


def clean_bars(
    raw: DataFrame, companies: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Parse raw bars, keep those that pass every rule, and add the company name."""
    return attach_company(
        filter_valid_bars(validate_deduped_bars(raw, date_formats)), companies
    )


def validate_all_bars(typed: DataFrame, only_rejected: bool = False) -> DataFrame:
    """Add `reject_reason` to every typed bar, and the original's `first_row_id` to duplicates.

    With `only_rejected`, valid bars are filtered out, most of them before any shuffle.
    """
    flagged = typed.withColumn("fault", value_reject_reason())
    must_keep = F.isnotnull("fault") if only_rejected else None
    grouped = with_group_aggregates(
        flagged,
        DEDUPE_KEY,
        "row_id",
        min_size=2,
        needed_anyway=must_keep,
        lowest_id=F.min("row_id"),
    )
    is_duplicate = F.col("row_id") > F.col("lowest_id")
    validated = grouped.select(
        *typed.columns,
        F.when(is_duplicate, DUPLICATE)
        .otherwise(F.col("fault"))
        .alias("reject_reason"),
        F.when(is_duplicate, F.col("lowest_id")).alias("first_row_id"),
    )
    return (
        validated.filter(F.isnotnull("reject_reason")) if only_rejected else validated
    )


def get_rejected_bars(
    raw: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Return the rejected bars with their raw values, `reject_reason` and `first_row_id`."""
    rejected = validate_all_bars(coerce_types(raw, date_formats), only_rejected=True)
    return rejected.select(
        "row_id", "source_file", "raw.*", "reject_reason", "first_row_id"
    )
