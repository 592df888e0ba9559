"""Date column expressions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LISTED_DAYS = 200


def build_date_filter(col_name: str, dates: Sequence[datetime.date]) -> Column:
    """Build a scan filter matching at least `dates`: IN for short lists, BETWEEN for long ones."""
    # Use SQL literals, since Python dates are converted via Java's hybrid Julian calendar.
    literals = [f"DATE '{date.isoformat()}'" for date in sorted(dates)]
    if len(literals) > _MAX_LISTED_DAYS:
        return F.expr(f"`{col_name}` BETWEEN {literals[0]} AND {literals[-1]}")
    return (
        F.expr(f"`{col_name}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )
