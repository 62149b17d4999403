"""A job's output directory, where each output is saved under a fixed name."""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import MissingInputError, OutputTakenError
from riskframe.session import run_in_parallel, apply_runtime_settings
from riskframe.sources import files
from riskframe.sources.csv_files import write_csv
from riskframe.sources.scratch import new_scratch_path

COMPLETE_MARKER = "_COMPLETE"

_CLAIMS_FOLDER = "_outputs"


@dataclass(frozen=True)
class Workspace:
    """Named outputs under one root directory. Reusing a name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output: str | None = None) -> "Workspace":
        """Open the workspace at `output`, or a new one under the shared checkpoint directory."""
        root = str(output).rstrip("/") if output else new_scratch_path(spark, "output")
        return cls(apply_runtime_settings(spark), root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def claim(self, name: str) -> str:
        """Register an output and return its path. Raise if it exists but no job wrote it."""
        path = self.path(name)
        marker_path = self.path(f"{_CLAIMS_FOLDER}/{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise OutputTakenError(
                    f"{path} was not written by a job; name another output"
                )
            files.touch(self.spark, marker_path)
        return path

    def mark_complete(self, name: str) -> None:
        files.touch(self.spark, self.path(f"{name}/{COMPLETE_MARKER}"))

    def is_complete(self, name: str) -> bool:
        return files.exists(self.spark, self.path(f"{name}/{COMPLETE_MARKER}"))

    def require(self, name: str, producer: str) -> str:
        """Return an output's path, raising if the output is missing or incomplete."""
        if not self.is_complete(name):
            raise MissingInputError(
                f"{self.path(name)} is absent or unfinished; run {producer}"
            )
        return self.path(name)

    def save(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        """Write the DataFrame as Parquet, partitioned on the `by` columns, and read it back."""
        df.write.mode("overwrite").partitionBy(*by).parquet(self.claim(name))
        self.mark_complete(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Save several tables concurrently."""
        run_in_parallel(
            self.spark, [partial(self.save, *item) for item in tables.items()]
        )

    def load(
        self, name: str, producer: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.require(name, producer))

    def save_csv(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> None:
        write_csv(df, self.claim(name), by)
        self.mark_complete(name)

    def save_json(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite").partitionBy(*by)
        writer.json(self.claim(name), ignoreNullFields=False)
        self.mark_complete(name)

    def save_text(self, name: str, df: DataFrame, by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*by).text(self.claim(name))
        self.mark_complete(name)

    def save_document(self, name: str, document: dict | list | tuple) -> None:
        """Save a new version of a small JSON document; a failed write leaves older ones intact."""
        version = max(self._document_numbers(name), default=0) + 1
        content = json.dumps(document, indent=2) + "\n"
        files.write_bytes(
            self.spark, self._document_path(name, version), content.encode()
        )

    def has_document(self, name: str) -> bool:
        return next(self._whole_documents(name), None) is not None

    def load_document(self, name: str, producer: str) -> Any:
        """Load the latest fully written version of a document."""
        for document in self._whole_documents(name):
            return document
        raise MissingInputError(f"{self.root} has no document {name}; run {producer}")

    def _whole_documents(self, name: str) -> Iterator[Any]:
        for version in sorted(self._document_numbers(name), reverse=True):
            with suppress(ValueError):
                yield json.loads(
                    files.read_bytes(self.spark, self._document_path(name, version))
                )

    def _document_numbers(self, name: str) -> list[int]:
        version_pattern = re.compile(rf"{re.escape(name)}\.([0-9]+)\.json")
        matches = map(
            version_pattern.fullmatch, files.list_folder(self.spark, self.root)
        )
        return [int(match[1]) for match in matches if match]

    def _document_path(self, name: str, version: int) -> str:
        return self.path(f"{name}.{version:06d}.json")
