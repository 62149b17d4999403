"""Arithmetic expressions that return null instead of NaN or an error for undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and +/-infinity (Spark orders NaN above infinity), and null for null."""
    return F.abs(number) < math.inf


def finite(number: Column | str) -> Column:
    """Replace NaN and +/-infinity with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(is_finite(number), number)


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null if the value is None."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column | str) -> Column:
    """Return 100 * part / total, or null if the total is 0."""
    return F.try_divide(part * 100.0, total)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of dividing doubles."""
    return F.call_function("div", dividend, divisor)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even to two decimals.

    Uses integer arithmetic, because most ties cannot be represented exactly as doubles.
    """
    hundredths = integer_divide(part * 10000, total)
    twice_remainder = (part * 10000 - hundredths * total) * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (hundredths % 2 == 1)
    )
    return (hundredths + round_up.cast("long")) / 100


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, because pair counts of large tables overflow 64 bits."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def logit(probability: Column, clip: float = 1e-6) -> Column:
    """Return the log odds of a probability after clipping it to [clip, 1 - clip]."""
    clipped = F.when(probability < clip, clip).when(probability > 1 - clip, 1 - clip)
    clipped = clipped.otherwise(probability)
    return F.log(clipped / (1 - clipped))
