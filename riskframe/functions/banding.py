"""Bin numeric values into labeled bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_band(
    value: Column, cutoffs: Sequence[Column | float], labels: Sequence
) -> Column:
    """Return the label of the band containing the value; upper bounds are inclusive.

    Requires one more label than cutoffs, because the first and last bands are open-ended.
    Returns null for a null value.
    """
    if len(labels) != len(cutoffs) + 1:
        raise ValueError(
            f"{len(cutoffs)} cuts make {len(cutoffs) + 1} bands, not {len(labels)}"
        )
    band = F.when(value.isNull(), None)
    for cutoff, label in zip(cutoffs, labels):
        band = band.when(value <= cutoff, label)
    return band.otherwise(labels[-1])
