"""Normalize manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property; Spark's trim only removes ASCII spaces.
_WHITESPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize(text: Column | str) -> Column:
    """Strip and lowercase the text so that variants of the same category compare equal."""
    return F.lower(strip(text))


def normalize_or_default(text: Column | str, default: str) -> Column:
    """Return the normalized text, or `default` if it is null or blank."""
    return F.coalesce(F.nullif(normalize(text), F.lit("")), F.lit(default))
