"""Feature encoding: impute nulls, standardize numeric features and one-hot encode categoricals."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.constants import constant
from riskframe.operators.columns import to_long_form
from riskframe.operators.imputation import fill, medians, most_frequent, value_counts
from riskframe.operators.lookups import Measured, measure_partitions
from riskframe.operators.moments import summarize
from riskframe.operators.ordered import with_row_number
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import stage
from riskframe.sources.tables import local_table
from riskframe.sources.workspace import Workspace

VECTOR = "encoded"

# `slot` is a category's zero-based index within its feature, ordered by descending frequency.
_COUNT_SCHEMA = "column_name string, value string, n long, slot long"

# MLlib finds split candidates for a numeric column from a 10,000-row sample, which misses a
# category of this frequency with probability 1e-13. Rarer categories keep their own indicator
# column, which does not rely on sampling.
_MIN_PAIRED_SHARE = 0.003

# Features up to this cardinality are looked up in a map literal, which is cheaper than a join.
_MAX_LISTED = 100


@dataclass(frozen=True)
class Scaling:
    """A numeric feature's non-null count, median, and post-imputation mean and stddev."""

    n: int
    fill_value: float
    center: float
    spread: float

    @classmethod
    def of(cls, stats: Row | None, median: float | None) -> "Scaling":
        """Build a scaling from statistics of the non-null values, imputing nulls as the median."""
        if median is None:
            return cls(0, 0.0, 0.0, 1.0)
        row_count = stats.n + stats.null_count
        delta = median - stats.mean
        null_fraction = stats.null_count / row_count
        variance = (stats.squares + delta * delta * stats.n * null_fraction) / row_count
        return cls(
            stats.n, median, stats.mean + delta * null_fraction, variance**0.5 or 1.0
        )


@dataclass(frozen=True)
class Encoding:
    """Fitted scalings for numeric features, and fill values and counts for categorical features.

    `pairs` maps each feature to the number of its columns that encode two categories; see `paired`.
    """

    scalings: dict[str, Scaling]
    fill_categories: dict[str, str | None]
    category_counts: DataFrame
    pairs: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Encoding":
        """Fit the encoding on a materialized training DataFrame."""

        def fit_categories() -> tuple[dict, DataFrame]:
            order_by = [-F.col("n"), "value"]
            counts_df = value_counts(df, categorical_cols)
            ranked_df = with_row_number(counts_df, ["column_name"], order_by, "slot")
            counts_df = stage(
                ranked_df.withColumn("slot", F.col("slot") - 1), "categories"
            )
            return most_frequent(counts_df, categorical_cols), counts_df

        moments_df = summarize(to_long_form(df, numeric_cols), ["column_name"], "value")
        col_medians, stats_rows, (modes, counts_df) = run_in_parallel(
            df.sparkSession,
            [lambda: medians(df, numeric_cols), moments_df.collect, fit_categories],
        )
        stats = {row.column_name: row for row in stats_rows}
        scalings = {
            name: Scaling.of(stats.get(name), col_medians[name])
            for name in numeric_cols
        }
        return cls(scalings, modes, counts_df)

    @classmethod
    def load(cls, folder: Workspace) -> "Encoding":
        params = folder.load_document("values", "the train stage")
        scalings = {
            name: Scaling(**scaling) for name, scaling in params["scalings"].items()
        }
        counts_df = folder.load("categories", "the train stage", _COUNT_SCHEMA)
        return cls(
            scalings, params["fill_categories"], counts_df, params.get("pairs", {})
        )

    def save(self, folder: Workspace) -> None:
        folder.save("categories", self.category_counts)
        scalings = {name: asdict(scaling) for name, scaling in self.scalings.items()}
        params = {"scalings": scalings, "fill_categories": self.fill_categories}
        folder.save_document(
            "values", params | ({"pairs": self.pairs} if self.pairs else {})
        )

    def without(self, excluded: Sequence[str]) -> "Encoding":
        """Return a copy of this encoding without the excluded features."""
        return Encoding(
            {
                name: value
                for name, value in self.scalings.items()
                if name not in excluded
            },
            {
                name: value
                for name, value in self.fill_categories.items()
                if name not in excluded
            },
            self.category_counts.filter(~F.col("column_name").isin(*excluded)),
            {name: value for name, value in self.pairs.items() if name not in excluded},
        )

    def paired(self, train_row_count: int) -> "Encoding":
        """Return a copy with fewer columns, for trees that evaluate every column at each split.

        Two categories of a feature share one column, encoded as -1 and 1. Each of the column's two
        thresholds isolates one category, just as a one-hot indicator would. The most frequent
        category is never paired, so 0 is common in every paired column.
        """
        can_pair = (F.col("slot") > 0) & (
            F.col("n") >= train_row_count * _MIN_PAIRED_SHARE
        )
        counts = (
            self.category_counts.filter(can_pair)
            .groupBy("column_name")
            .count()
            .collect()
        )
        return replace(self, pairs={name: count // 2 for name, count in sorted(counts)})

    def table(self) -> DataFrame:
        """Return a summary with one row per numeric feature (category '') and one per category."""
        numeric_df = local_table(
            self.category_counts.sparkSession,
            [
                (name, "", *asdict(scaling).values())
                for name, scaling in self.scalings.items()
            ],
            "feature string, category string, n long, fill_value double, center double, "
            "spread double",
        )
        modes = F.create_map(
            *(F.lit(v) for pair in self.fill_categories.items() for v in pair)
        )
        counts_df = self.category_counts.drop("slot").toDF("feature", "category", "n")
        category_df = counts_df.withColumn(
            "is_fill", F.col("category") == modes[F.col("feature")]
        )
        return numeric_df.unionByName(category_df, allowMissingColumns=True)

    def columns(self) -> list[tuple[str, str]]:
        """Return (feature, category) for each vector index; category is '' for numeric features.

        The collected list has one entry per model coefficient, and MLlib already holds those on
        the driver.
        """
        features = list(self.fill_categories)
        rows = self.category_counts.collect()
        rows.sort(key=lambda row: (features.index(row.column_name), row.slot))
        return [(name, "") for name in self.scalings] + [row[:2] for row in rows]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values in all features."""
        fill_values = {
            name: scaling.fill_value for name, scaling in self.scalings.items()
        }
        return fill(df, fill_values | self.fill_categories)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Impute missing values, then center and scale the numeric features."""
        scaled = {
            name: (F.col(name) - s.center) / s.spread
            for name, s in self.scalings.items()
        }
        return self.fill(df).withColumns(scaled)

    def with_active_indicators(self, df: DataFrame) -> DataFrame:
        """Standardize and add `active`, a sorted array of each known 'feature=category' value."""
        exprs = [
            F.when(F.isnotnull(_slot(name)), _indicator_name(name))
            for name in self._slots
        ]
        active = F.sort_array(F.array_compact(F.array(*exprs).cast("array<string>")))
        return (
            self._with_slots(df)
            .withColumn("active", active)
            .drop(*map(_slot, self._slots))
        )

    def width(self) -> int:
        """Return the total number of numeric features and one-hot indicators."""
        return len(self.scalings) + sum(lookup.count for lookup in self._slots.values())

    def positions(self, df: DataFrame, *kept: str) -> DataFrame:
        """Select `kept`, the standardized numeric features and each category's index in `columns`.

        Unseen categories get index -1.
        """
        exprs, offset = [], len(self.scalings)
        for name, lookup in self._slots.items():
            exprs.append(
                F.coalesce(F.col(_slot(name)) + offset, F.lit(-1))
                .cast("int")
                .alias(name)
            )
            offset += lookup.count
        return self._with_slots(df).select(*kept, *self.scalings, *exprs)

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the features from `positions` and one weight per `columns`."""
        weight_array = constant(weights, "array<double>")
        numeric_terms = [
            F.col(name) * weight for name, weight in zip(self.scalings, weights)
        ]
        category_terms = [
            F.coalesce(F.get(weight_array, name), F.lit(0.0)) for name in self._slots
        ]
        return sum([*numeric_terms, *category_terms], F.lit(0.0))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the sparse feature vector `encoded`.

        Unseen categories map to an extra last index that the encoder drops, so they encode as all
        zeros. Column metadata supplies the cardinality, so the encoder does not scan the data.
        """
        index_cols, pair_cols, input_cols = {}, {}, list(self.scalings)
        for name, table in self._slots.items():
            slot, paired = F.coalesce(
                _slot(name), F.lit(table.count)
            ), 2 * self.pairs.get(name, 0)
            unpaired = table.count - paired
            index = (
                F.when(slot > paired, slot - paired)
                .when(slot > 0, unpaired)
                .otherwise(0)
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": unpaired + 1}}
            index_cols[f"_{name}_place"] = index.cast("double"), metadata
            pair_exprs = {
                f"_{name}_pair_{n}": F.when(slot == n, -1.0)
                .when(slot == n + 1, 1.0)
                .otherwise(0.0)
                for n in range(1, paired, 2)
            }
            pair_cols |= pair_exprs
            input_cols += [f"_{name}", *pair_exprs]
        ohe_cols = [f"_{name}" for name in self._slots]
        encoded_df = self._with_slots(df).select(
            "*",
            *(
                expr.alias(name, metadata=metadata)
                for name, (expr, metadata) in index_cols.items()
            ),
            *(expr.alias(name) for name, expr in pair_cols.items()),
        )
        if ohe_cols:
            encoder = OneHotEncoder(inputCols=list(index_cols), outputCols=ohe_cols)
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(inputCols=input_cols, outputCol=VECTOR)
        to_drop = [
            *self.scalings,
            *self._slots,
            *map(_slot, self._slots),
            *index_cols,
            *ohe_cols,
            *pair_cols,
        ]
        return assembler.transform(encoded_df).drop(*to_drop)

    def _with_slots(self, df: DataFrame) -> DataFrame:
        """Standardize and add a slot column per categorical feature, null for unseen categories."""
        slots = {
            _slot(name): _category_index(values, name)
            for name, values in self._listed.items()
        }
        df = self.standardize(df).withColumns(slots)
        for name, lookup in self._slots.items():
            if name in self._listed:
                continue
            # A salted join reads its input twice; stage it so the cost does not compound per join.
            input_df = df if lookup.is_small else stage(df, "encoding")
            df = lookup.onto(input_df, [name], spread_by=[*self.scalings, *self._slots])
        return df

    @cached_property
    def _slots(self) -> dict[str, Measured]:
        """Category-to-slot lookup table for each feature with at least one category."""
        tables = measure_partitions(self.category_counts.drop("n"), "column_name")
        features = [name for name in self.fill_categories if name in tables]
        return {name: tables[name].renamed(name, _slot(name)) for name in features}

    @cached_property
    def _listed(self) -> dict[str, list[str]]:
        """Categories of each low-cardinality feature, in slot order."""
        cols = [
            name
            for name, t in self._slots.items()
            if t.is_small and t.count <= _MAX_LISTED
        ]
        rows = self.category_counts.filter(F.col("column_name").isin(cols)).collect()
        rows.sort(key=lambda row: row.slot)
        return {
            name: [row.value for row in rows if row.column_name == name]
            for name in cols
        }


def _category_index(values: list[str], feature: str) -> Column:
    slot_by_value = {value: slot for slot, value in enumerate(values)}
    return F.try_element_at(constant(slot_by_value, "map<string, long>"), feature)


def _slot(feature: str) -> str:
    return f"_{feature}_slot"


def _indicator_name(feature: str) -> Column:
    return F.concat(F.lit(f"{feature}="), feature)
