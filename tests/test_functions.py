"""Tests for column expressions. The malformed inputs are synthetic."""

import datetime
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.functions import dates, numeric, parsing, statistics, text
from barloom.session import create_small_dataframe
from tests.made_up import day


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_small_dataframe(spark, zip(inputs), f"x {data_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(expression).collect()), strict=True)
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        "+1.5": 1.5,
        "1.2e+01": 12.0,
        "\xa0 7\t": 7.0,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,204.50",
        "1d",
        "1f",
        "0x1p3",
    ]
    invalid += ["1 2", "1_000", "1e", "1.2.3", "$18", "\x011", "1\x00", "١٢"]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, parsing.parse_number("x"), list(expected))
        == expected
    )


def test_parse_volume_truncates_toward_zero_with_full_int64_precision(spark):
    expected = {
        "1000.0": 1000,
        "10.9": 10,
        "-5.9": -5,
        "1e3": 1000,
        "0.99999999999999999": 0,
        "-41." + "9" * 40: -41,
        "0.0" + "9" * 40 + "e3": 99,
        "0.100000000000000000e-999999999": 0,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e999999999": None,
        "NaN": None,
    }
    assert (
        evaluate_expression(spark, parsing.parse_volume("x"), list(expected))
        == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2019",
        "2019-02-29",
        "2019-3-4",
        "03/14/2019",
        "2019-03-04T10:00",
        "0000-01-01",
    ]
    expected = {" 2020-02-29\n": datetime.date(2020, 2, 29)} | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, parsing.parse_date("x"), list(expected)) == expected
    )


def test_normalize_ticker_trims_and_uppercases_unicode(spark):
    expected = {
        "\tab.c\xa0": "AB.C",
        "\N{EM SPACE}straße é": "STRASSE É",
        " ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, text.normalize_ticker("x"), list(expected))
        == expected
    )


def test_csv_fields_split_outside_quotes_only(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a,"never, closed': ["a", "never, closed"],
        '"' + '""x,' * 20_000 + '"': ['"x,' * 20_000],
    }
    fields = F.transform(text.split_fields(F.col("x")), text.unquote)
    assert evaluate_expression(spark, fields, list(expected)) == expected


def test_date_filter_never_excludes_requested_dates(spark):
    ancient_dates = [datetime.date(1, 1, 1), datetime.date(1582, 10, 10)]
    requested_dates = ancient_dates + [day(n) for n in range(0, 600, 2)]
    input_dates = [*ancient_dates, day(0), day(1), day(2), day(600)]
    expected_by_count = {0: [], 4: requested_dates[:4], 300: input_dates[:-1]}
    for count, expected in expected_by_count.items():
        matches = evaluate_expression(
            spark,
            dates.build_date_filter("x", requested_dates[:count]),
            input_dates,
            "date",
        )
        assert [date for date in input_dates if matches[date]] == expected


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate_expression(
        spark, numeric.round_half_even("x", 2), [0.125, 0.375, -0.001], "double"
    )
    assert list(rounded.values()) == [0.12, 0.38, 0.0]
    assert math.copysign(1, rounded[-0.001]) == 1


@pytest.mark.parametrize(
    "values",
    [[1.0], [1.0, 4.0], [1.0, 4.0, 9.5], [1.0, 4.0, 9.5, -3.0, 2.0], [0.1] * 7],
)
def test_sample_moments_match_pandas(spark, values):
    agg_funcs = (
        statistics.sample_std,
        statistics.sample_skewness,
        statistics.sample_kurtosis,
    )
    actual = (
        create_small_dataframe(spark, zip(values), "x double")
        .agg(*[func("x") for func in agg_funcs])
        .first()
    )
    expected = pd.Series(values).agg(["std", "skew", "kurt"])
    assert list(actual) == pytest.approx(
        [None if math.isnan(x) else x for x in expected]
    )
