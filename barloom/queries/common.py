"""Shared query helpers: input readers, output directory resolution and reference SQL fragments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.features import build_features
from barloom.operators.series import adjusted_returns
from barloom.plans.layout import Layout
from barloom.session import new_scratch_dir
from barloom.sources.tables import read_bars

BARS_SQL = "SELECT * FROM daily_prices JOIN stocks USING (stock_id)"

SERIES_WINDOW_SQL = "WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)"

RETURNS_SQL = f"""
SELECT ticker, sector, trade_date,
       (adjusted_close / lag(adjusted_close) OVER series - 1) * 100 AS daily_return
FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
QUALIFY daily_return IS NOT NULL
"""


def read_returns(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the stored bars and compute percentage returns from the adjusted close."""
    return adjusted_returns(read_bars(spark, data_dir), keep)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars and build model features, dropping rows with missing features."""
    return build_features(read_bars(spark, data_dir))


def resolve_output_layout(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> Layout:
    """Return a layout rooted at `out_dir`, defaulting to a new shared scratch directory."""
    return Layout(out_dir or new_scratch_dir(spark, purpose))


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Build a SQL expression that rounds half to even."""
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def round_half_up_sql(expr: str, decimals: int) -> str:
    """Build a SQL expression that rounds a double's decimal string form half away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {decimals})::DOUBLE"


def strip_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def control_totals_sql(name_column: str, **tables: tuple[str, str]) -> str:
    """Build SQL for the row count and sum of absolute values of each named (query, column) pair."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_column}, count(*) AS row_count, "
        f"coalesce(sum(abs({column}::DOUBLE)), 0) AS value_sum FROM ({query})"
        for name, (query, column) in tables.items()
    )
