"""Parse numbers, percentages, loan terms and months from text. Invalid input returns null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "1d", "0x1p3" and "NaN", so match the valid formats explicitly.
_PADDED_TEMPLATE = r"\A\p{IsWhite_Space}*+(%s)\p{IsWhite_Space}*+\z"
_INTEGER_PATTERN = _PADDED_TEMPLATE % r"[+-]?[0-9]++"
_DECIMAL_PATTERN = (
    _PADDED_TEMPLATE % r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)

_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MONTH_PATTERN = rf"\A(?i:{'|'.join(_MONTH_NAMES)})-[0-9]{{2}}\z"
_FIRST_YEAR = 1969


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing surrounding whitespace."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    # x % inf is x, or NaN if x overflowed; a comparison would parse the text twice.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_percent(text: Column | str) -> Column:
    """Parse the number in text such as '10.65%'; the percent sign is optional."""
    return parse_decimal(F.replace(text, F.lit("%")))


def first_digits(text: Column | str) -> Column:
    """Extract the first run of digits as an int: ' 36 months' and '36.0' both return 36."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def joined_digits(text: Column | str) -> Column:
    """Remove all non-digit characters: '36.0' becomes '360'."""
    return F.regexp_replace(text, "[^0-9]+", "")


def parse_month(text: Column | str) -> Column:
    """Parse a month such as 'Mar-19' to its first day, ignoring case. Years map to 1969-2068."""
    month = F.find_in_set(
        F.lower(F.substring(text, 1, 3)), F.lit(",".join(_MONTH_NAMES))
    )
    year = (
        F.pmod(F.substring(text, 5, 2).try_cast("int") - _FIRST_YEAR, 100) + _FIRST_YEAR
    )
    return F.when(
        F.rlike(text, F.lit(_MONTH_PATTERN)), F.make_date(year, month, F.lit(1))
    )


def label_index(text: Column | str, labels: Sequence[str]) -> Column:
    """Return the zero-based index of the text in `labels`, or null if it is not found."""
    index_map = F.create_map(
        *(F.lit(v) for i, label in enumerate(labels) for v in (label, i))
    )
    return F.try_element_at(index_map, text)
