"""Source table readers and conversions between DataFrames and Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.session import apply_runtime_settings
from riskframe.sources import files


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet table from `tables_dir`. An explicit schema skips schema inference."""
    path = table_path(tables_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"the table {name} is not at {path}")
    reader = apply_runtime_settings(spark).read
    return (reader.schema(schema) if schema else reader).parquet(path)


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Validate that the required columns exist and return the DataFrame unchanged."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingInputError(f"{description} lacks the columns {', '.join(missing)}")
    return df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions.

    Useful before expensive per-row work. Input with enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def row_count(df: DataFrame) -> Column:
    """Return the DataFrame's row count as a scalar subquery."""
    return df.select(F.count("*")).scalar()


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a parameter table, raising instead of truncating if it exceeds `limit` rows."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise UnusableDataError(f"more than {limit:,} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with a size known to the query planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
