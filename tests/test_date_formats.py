"""Tests for cleaning raw bars with mixed date formats. The malformed dates are synthetic."""

import datetime

import pytest

from barloom.functions.parsing import parse_date
from tests.made_up import table


@pytest.mark.parametrize(
    "date_formats", [[], ["MM/DD/YY"], ["DD-MMM-YYYY"], ["YYYY-MM-DD-DD"]]
)
def test_rejects_invalid_date_formats(spark, date_formats):
    with pytest.raises(ValueError, match="date format"):
        parse_date("date", date_formats)
