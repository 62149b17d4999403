"""Test helpers for comparing results, querying Parquet tables with SQL and writing small tables."""

import csv
import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskframe.models.classifiers import Settings
from riskframe.sources import files

REGISTRY_TABLES = ("saved_models", "numeric_terms", "category_terms", "deployments")

# For pipeline integration tests; model quality is tested with the default hyperparameters.
SMALL_MODEL_SETTINGS = Settings(
    forest_trees=8, forest_depth=4, boosting_trees=4, boosting_depth=3
)


def sample_tables(scale_factor: str) -> str:
    """Return the sample table directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the key column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def table_rows(tables_dir: str | Path, table_name: str) -> list[dict]:
    return parquet_rows(f"{tables_dir}/{table_name}.parquet")


def sample_rows(table_name: str) -> list[dict]:
    return table_rows(sample_tables("sf0.001"), table_name)


def parquet_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def json_rows(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def add_rows(tables_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows as a Parquet file with the sample table's schema; omitted columns are null."""
    schema = pq.read_schema(f"{sample_tables('sf0.001')}/{table_name}.parquet")
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.glob('*.parquet')))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)


def inject_write_failure(
    document_name: str, fail_after_bytes: int = 0
) -> AbstractContextManager:
    """Make every write of the named document fail after the given number of bytes."""
    original_write = files.write_bytes

    def write_or_fail(spark, path: str, content: bytes) -> None:
        should_fail = Path(path).name.startswith(f"{document_name}.")
        original_write(
            spark, path, content[:fail_after_bytes] if should_fail else content
        )
        if should_fail:
            raise OSError("a stop made up for the test")

    return patch.object(files, "write_bytes", write_or_fail)


def sql_rows(query: str, tables_dir: str | Path) -> list[dict]:
    """Return the rows of a DuckDB query, with each table in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order; floats may differ by the tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]
