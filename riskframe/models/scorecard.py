"""Linear models stored as plain coefficients and scored in one column expression, with no join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.constants import constant
from riskframe.functions.numbers import sigmoid
from riskframe.models.classifiers import Classifier
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


class Scorer(Protocol):
    """Interface that a model must implement to be used for scoring."""

    def label(self) -> Column:
        """Return the model name reported with its predictions."""

    def income_edges(self) -> Sequence[Column]:
        """Return the income bin edges from training: minimum, two cut points and maximum."""

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability of default."""


class NumericTerm(NamedTuple):
    fill_value: float
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class Scorecard:
    """Linear model from one training run. Null categories are imputed from `fill_categories`."""

    run_id: int
    label: str
    intercept: float
    income_edges: Sequence[float]
    numeric_terms: dict[str, NumericTerm]
    category_weights: dict[str, dict[str, float]]
    fill_categories: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def of(
        cls, classifier: Classifier, run_id: int, income_edges: Sequence[float]
    ) -> "Scorecard":
        """Build a scorecard that reproduces the probabilities of a fitted logistic classifier."""
        scalings = classifier.encoding.scalings
        terms = {}
        weights = {}
        for feature, category, weight in classifier.coefficients():
            if scaling := scalings.get(feature):
                terms[feature] = NumericTerm(
                    scaling.fill_value, scaling.center, scaling.spread, weight
                )
            else:
                weights.setdefault(feature, {})[category] = weight
        label = f"{classifier.name}_run_{run_id}"
        fills = classifier.encoding.fill_categories
        return cls(
            run_id,
            label,
            classifier.model.intercept,
            income_edges,
            terms,
            weights,
            fills,
        )


@dataclass(frozen=True)
class ScorecardScorer:
    """Scores each row with the scorecard selected by `run_column`, or the first one if it is unset.

    Each parameter is an array literal with one element per scorecard, so the per-row cost does not
    depend on the number of scorecards. Rows with no matching scorecard get a null probability.
    """

    cards: Sequence[Scorecard]
    run_column: str | None = None

    def label(self) -> Column:
        return self._parameter(lambda card: card.label, "string")

    def income_edges(self) -> list[Column]:
        edges = self._parameter(lambda card: list(card.income_edges), "array<double>")
        return [edges[index] for index in range(4)]

    def terms(self) -> dict[str, Column]:
        """Return each feature's contribution to the log odds of default."""
        numeric_terms = {name: self._numeric_term(name) for name in NUMERIC_FEATURES}
        return numeric_terms | {
            name: self._category_term(name) for name in CATEGORICAL_FEATURES
        }

    def with_probability(self, df: DataFrame) -> DataFrame:
        intercept = self._parameter(lambda card: card.intercept, "double")
        return df.withColumn(
            "probability", sigmoid(sum(self.terms().values(), intercept))
        )

    def _numeric_term(self, feature: str) -> Column:
        term = self._parameter(
            lambda card: card.numeric_terms[feature]._asdict(),
            "struct<fill_value: double, center: double, spread: double, weight: double>",
        )
        return (
            term.weight
            * (F.coalesce(feature, term.fill_value) - term.center)
            / term.spread
        )

    def _category_term(self, feature: str) -> Column:
        """Return the category's weight, or 0 for unseen categories and nulls with no fill value."""
        weights = self._parameter(
            lambda card: card.category_weights.get(feature, {}), "map<string, double>"
        )
        fill_value = self._parameter(
            lambda card: card.fill_categories.get(feature), "string"
        )
        return F.coalesce(
            F.try_element_at(weights, F.coalesce(feature, fill_value)), F.lit(0.0)
        )

    def _parameter(
        self, get_value: Callable[[Scorecard], Any], data_type: str
    ) -> Column:
        values = constant(
            [get_value(card) for card in self.cards], f"array<{data_type}>"
        )
        return F.get(values, self._position)

    @cached_property
    def _position(self) -> Column:
        if self.run_column is None:
            return F.lit(0)
        run_ids = constant([card.run_id for card in self.cards], "array<long>")
        return (F.array_position(run_ids, F.col(self.run_column)) - 1).cast("int")
