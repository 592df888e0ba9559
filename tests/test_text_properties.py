"""Property-based tests comparing parsing with Python's standard library on generated text."""

import csv
import io
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.functions import parsing, text
from barloom.session import create_small_dataframe

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def evaluate_expression(spark, expression, inputs):
    df = create_small_dataframe(spark, zip(inputs), "x string")
    return [row[0] for row in df.select(expression).collect()]


def strict_float(raw):
    try:
        number = float(raw) if re.fullmatch(r"[-+.\deE]+", raw.strip()) else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None


@few_large_examples
@given(
    st.lists(
        st.text("0011299+-.eEdfxp_ \t\xa0", max_size=6), min_size=200, max_size=200
    )
)
def test_numbers_parse_as_strict_decimals(spark, inputs):
    assert evaluate_expression(spark, parsing.parse_number("x"), inputs) == list(
        map(strict_float, inputs)
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1), min_size=50, max_size=50
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(text.split_fields(F.col("x")), text.unquote)
    assert evaluate_expression(spark, fields, buffer.getvalue().splitlines()) == records
