"""Lookup joins that check the smaller side's size before broadcasting and handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskframe.session import shuffle_partitions
from riskframe.sources.scratch import stage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_OF_VARYING_SIZE = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Measured:
    """A materialized table with its row count, size in bytes and any extra aggregates."""

    rows: DataFrame
    count: int
    size_bytes: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= MAX_BROADCAST_BYTES

    def renamed(self, *columns: str) -> "Measured":
        return replace(self, rows=self.rows.toDF(*columns))

    def onto(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join this table, which must have at most one row per join key, onto `rows`.

        A small table is broadcast. Otherwise `rows` is salted by `spread_by`, columns that vary
        within a key, and this table is replicated only for the salts that occur: a hot key is
        spread over all tasks, while a rare key is not replicated. Null keys never match.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(on), how)
        salt = F.pmod(F.xxhash64(*spread_by), shuffle_partitions(rows.sparkSession))
        salted = rows.withColumn("_salt", salt)
        replicated = (
            salted.select(*on, "_salt")
            .distinct()
            .join(self.rows.hint("merge"), list(on))
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    def filter(self, rows: DataFrame, how: str = "semi") -> DataFrame:
        """Filter `rows` with a semi or anti join against this table of keys."""
        keys = F.broadcast(self.rows) if self.is_small else self.rows
        return rows.join(keys, self.rows.columns, how)


def measure(df: DataFrame, **totals: Column) -> Measured:
    """Compute a materialized table's row count, uncompressed size and extra totals in one scan.

    An `Observation` on the write would avoid that scan, but leaves the session unable to send a
    freshly fitted MLlib model to its executors.
    """
    row_bytes = _size_in_bytes(F.struct("*"), df.schema)
    count, size, *total_values = df.select(
        F.count("*"), F.sum(row_bytes), *totals.values()
    ).first()
    return Measured(df, count, size or 0, dict(zip(totals, total_values)))


def measure_partitions(df: DataFrame, column: str) -> dict[Any, Measured]:
    """Split a materialized table by a low-cardinality column and measure each partition."""
    payload = df.drop(column)
    row_bytes = _size_in_bytes(F.struct(*payload.columns), payload.schema)
    sizes = df.groupBy(column).agg(F.count("*"), F.sum(row_bytes)).collect()
    return {
        value: Measured(df.filter(F.col(column) == value).drop(column), count, size, {})
        for value, count, size in sizes
    }


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Stage and measure a lookup table with at most one row per key, then join it onto `rows`."""
    return measure(stage(lookup, "lookup")).onto(rows, on, spread_by)


def distinct_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a numeric key for a semi or anti join with a much larger table.

    The keys are counted and, if small enough, broadcast to avoid shuffling the larger table.
    """
    keys = df.select(key).distinct()
    return (
        F.broadcast(keys)
        if keys.count() * _BYTES_PER_FIELD <= MAX_BROADCAST_BYTES
        else keys
    )


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the uncompressed size of a value of any type."""
    size = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(kind, StructType):
        variable_fields = [
            field for field in kind if isinstance(field.dataType, _OF_VARYING_SIZE)
        ]
        fixed_size = size * (len(kind) - len(variable_fields))
        return sum(
            (
                _size_in_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_size,
        )
    if isinstance(kind, MapType):
        keys_size = _size_in_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return keys_size + _size_in_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, _OF_VARYING_SIZE):
        total_size = F.aggregate(
            value, size, lambda acc, x: acc + _size_in_bytes(x, kind.elementType)
        )
    elif isinstance(kind, ArrayType):
        total_size = size * (F.array_size(value) + 1)
    else:
        total_size = size + F.octet_length(value)
    return F.coalesce(total_size, size)
