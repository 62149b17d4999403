"""Test parsing, text and arithmetic column expressions. The malformed inputs are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from riskframe.functions.banding import assign_band
from riskframe.functions.numbers import (
    exact_product,
    finite,
    logit,
    rounded_percent,
    sigmoid,
)
from riskframe.functions.parsing import (
    first_digits,
    joined_digits,
    label_index,
    parse_decimal,
    parse_integer,
    parse_month,
    parse_percent,
)
from riskframe.functions.text import normalize, normalize_or_default
from riskframe.sources.tables import local_table


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = local_table(spark, zip(expected), f"value {data_type}")
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_parse_decimal(check):
    valid = {
        "1": 1.0,
        " -2.50\t": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1e3,
        "1.7e308": 1.7e308,
    }
    invalid = [
        "",
        ".",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1 2",
        "٣",
        None,
    ]
    check(parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_integer(check):
    check(
        parse_integer,
        {" +7 ": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "7.0": None},
    )


def test_parse_percent(check):
    check(
        parse_percent,
        {"10.65%": 10.65, " 9.5 %": 9.5, "%1%2": 12.0, "%": None, "12,5%": None},
    )


def test_training_and_scoring_parse_loan_term_differently(check):
    check(
        first_digits,
        {" 36 months": 36, "36.0": 36, "three years": None, "2147483648": None},
    )
    check(joined_digits, {" 36 months": "36", "36.0": "360", "three years": ""})


def test_parse_month_maps_two_digit_years_to_1969_through_2068(check):
    valid = {
        "Jan-69": date(1969, 1, 1),
        "dEC-68": date(2068, 12, 1),
        "Feb-00": date(2000, 2, 1),
    }
    invalid = [
        "19-Mar",
        " Mar-19",
        "Mar-19\n",
        "March-19",
        "Mar-2019",
        "Mar-9",
        "",
        None,
    ]
    check(parse_month, valid | dict.fromkeys(invalid))


def test_label_index(check):
    check(
        lambda text: label_index(text, ["a", "b"]),
        {"a": 0, "b": 1, "A": None, None: None},
    )


def test_normalize_lowercases_and_trims_unicode_whitespace(check):
    check(
        normalize,
        {"\t RENT　\n": "rent", " A b ": "a b", "ÉTÉ": "été", " ": "", None: None},
    )
    check(
        lambda text: normalize_or_default(text, "?"), {" A": "a", "\n": "?", None: "?"}
    )


def test_band_upper_bounds_are_inclusive(check):
    expected = {
        -1.0: "low",
        2.0: "low",
        2.5: "mid",
        6.0: "mid",
        11.0: "high",
        None: None,
    }
    check(
        lambda value: assign_band(value, [2, 6], ["low", "mid", "high"]),
        expected,
        "double",
    )
    with pytest.raises(ValueError):
        assign_band(F.lit(1), [2, 6], ["low", "high"])


def test_non_finite_values_become_null(check):
    check(finite, {1.5: 1.5, nan: None, inf: None, -inf: None}, "double")


def test_percentages_round_half_to_even(check):
    check(
        lambda numerator: rounded_percent(numerator, F.lit(20_000)),
        {1: 0.0, 3: 0.02, 5: 0.02, 203: 1.02},
        "long",
    )


def test_pair_counts_do_not_overflow(check):
    check(lambda count: exact_product(count, count), {10**13: 10**26}, "long")


def test_log_odds_stay_finite(check):
    check(
        lambda p: F.round(sigmoid(logit(p)), 9),
        {0.0: 1e-6, 0.25: 0.25, 1.0: 0.999999},
        "double",
    )
    check(sigmoid, {-1e6: 0.0, 1e6: 1.0}, "double")
