"""Model registry that stores the scorecard of each training run and the deployment history.

A registry is a directory with four small tables: saved_models, numeric_terms, category_terms and
deployments. A fifth, category_fills, exists once a scorecard that imputes null categories has been
published. All tables are append-only. The run with the highest deploy_id is the one being served.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError
from riskframe.models.scorecard import NumericTerm, Scorecard, ScorecardScorer
from riskframe.schema import NUMERIC_FEATURES
from riskframe.session import run_in_parallel
from riskframe.sources import files
from riskframe.sources.tables import (
    collect_bounded,
    local_table,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

# Scorecards are inlined as literals in the query plan; a larger table is not valid scorecard data.
MAX_ROWS = 500_000

_SCHEMAS = {
    "saved_models": "run_id long, model_label string, saved_at timestamp_ntz, intercept double, "
    "income_min double, income_cut1 double, income_cut2 double, income_max double",
    "numeric_terms": "run_id long, feature string, fill_value double, center double, "
    "spread double, weight double",
    "category_terms": "run_id long, feature string, category string, weight double",
    "category_fills": "run_id long, feature string, category string",
    "deployments": "deploy_id long, deployed_at timestamp_ntz, run_id long, reason string",
}
_MODEL_TABLES = ("saved_models", "numeric_terms", "category_terms", "category_fills")


@dataclass(frozen=True)
class Registry:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        if not self._has(name):
            raise MissingInputError(
                f"no model is saved: {self.folder} lacks the table {name}"
            )
        return read_table(self.spark, self.folder, name, _SCHEMAS[name])

    def deployments(self) -> list[Row]:
        """Return all deployments, oldest first."""
        rows = collect_bounded(self.table("deployments"), MAX_ROWS, "deployments")
        if not rows:
            raise MissingInputError(
                f"no model is in service: {self.folder} has no deployment"
            )
        return sorted(rows)

    def is_serving(self) -> bool:
        """Return whether any model has been deployed."""
        return self._has_rows("deployments")

    def serving_run(self) -> int:
        return self.deployments()[-1].run_id

    def serving_scorer(self) -> ScorecardScorer:
        return ScorecardScorer(self.scorecards([self.serving_run()]))

    def scorecards(self, run_ids: Sequence[int]) -> list[Scorecard]:
        """Load the scorecards for `run_ids`, in the given order."""

        def load_by_run(name: str) -> dict[int, list[Row]]:
            rows_by_run = defaultdict(list)
            if name == "category_fills" and not self._has(name):
                return rows_by_run
            filtered_df = self.table(name).filter(F.col("run_id").isin(*run_ids))
            for row in collect_bounded(filtered_df, MAX_ROWS, f"rows in {name}"):
                rows_by_run[row.run_id].append(row)
            return rows_by_run

        tables = run_in_parallel(
            self.spark, [partial(load_by_run, name) for name in _MODEL_TABLES]
        )
        return [
            _build_scorecard(run_id, *(table[run_id] for table in tables))
            for run_id in run_ids
        ]

    def next_run_id(self) -> int:
        """Return an id greater than every existing run id, including partially published runs."""
        tables = [self.table(name) for name in _MODEL_TABLES if self._has(name)]
        return 1 + max(
            (table.agg(F.max("run_id")).first()[0] or 0 for table in tables), default=0
        )

    def publish(self, card: Scorecard) -> None:
        """Save a scorecard under a new run id, writing saved_models last as the commit marker."""
        run = card.run_id
        self._append(
            "numeric_terms", [(run, name, *t) for name, t in card.numeric_terms.items()]
        )
        self._append(
            "category_terms",
            [
                (run, name, *term)
                for name, weights in card.category_weights.items()
                for term in weights.items()
            ],
        )
        self._append(
            "category_fills", [(run, *fill) for fill in card.fill_categories.items()]
        )
        self._append(
            "saved_models",
            [(run, card.label, _utc_now(), card.intercept, *card.income_edges)],
        )

    def deploy(self, run_id: int, reason: str) -> None:
        """Deploy a saved run. This is a no-op if the run is already being served."""
        self.scorecards([run_id])
        history = self.deployments() if self.is_serving() else []
        if history and history[-1].run_id == run_id:
            return
        deploy_id = history[-1].deploy_id + 1 if history else 1
        deployed_at = max([_utc_now(), *(row.deployed_at for row in history)])
        self._append("deployments", [(deploy_id, deployed_at, run_id, reason)])
        log.info("run %d is now in service (%s)", run_id, reason)

    def copy_to(self, folder: str) -> "Registry":
        """Copy the registry to `folder`, skipping non-empty target tables, and return the copy."""
        target = Registry(self.spark, folder)

        def copy_table(name: str) -> None:
            if self._has(name) and not target._has_rows(name):
                target._append_table(name, self.table(name))

        run_in_parallel(self.spark, [partial(copy_table, name) for name in _SCHEMAS])
        return target

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, table_path(self.folder, name))

    def _has_rows(self, name: str) -> bool:
        return self._has(name) and not self.table(name).isEmpty()

    def _append(self, name: str, rows: Iterable[Sequence]) -> None:
        self._append_table(name, local_table(self.spark, rows, _SCHEMAS[name]))

    def _append_table(self, name: str, df: DataFrame) -> None:
        """Append a small DataFrame as a single file so the write is atomic for readers."""
        df.coalesce(1).write.mode("append").parquet(table_path(self.folder, name))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _build_scorecard(
    run_id: int,
    models: list[Row],
    numeric: list[Row],
    categories: list[Row],
    fills: list[Row],
) -> Scorecard:
    terms = {row.feature: NumericTerm(*row[2:]) for row in numeric}
    if not models or not terms.keys() >= set(NUMERIC_FEATURES):
        raise MissingInputError(f"no complete model is saved for run {run_id}")
    weights = {}
    for row in categories:
        weights.setdefault(row.feature, {})[row.category] = row.weight
    model = models[0]
    edges = [model.income_min, model.income_cut1, model.income_cut2, model.income_max]
    fill_values = {row.feature: row.category for row in fills}
    return Scorecard(
        run_id, model.model_label, model.intercept, edges, terms, weights, fill_values
    )
