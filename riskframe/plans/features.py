"""Feature engineering stage: the label and the 31 features available at application time."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.functions.banding import assign_band
from riskframe.functions.numbers import double, finite
from riskframe.functions.parsing import label_index
from riskframe.operators.imputation import FillValues, fill
from riskframe.operators.quantiles import MEDIAN, exact_quantiles
from riskframe.operators.splitting import TEST, TRAIN, with_train_test_split
from riskframe.plans.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_TABLE,
    CleaningRules,
    clean,
    run_cleaning,
    stage_resolved,
)
from riskframe.plans.loans import read_loans
from riskframe.schema import CHARGED_OFF, EMPLOYMENT_LABELS, FEATURES, NUMERIC_FEATURES
from riskframe.sources.scratch import stage
from riskframe.sources.tables import require_columns
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)

FEATURE_TABLE = "features"
INCOME_EDGES = "income_edges"

# Income tercile labels, in ascending order.
INCOME_BANDS = ("Low", "Medium", "High")

# Employment band labels, and the inclusive upper bounds in years of the first two bands.
EMPLOYMENT_BANDS = ("New", "Mid", "Experienced")
EMPLOYMENT_CUTS = (2, 6)
UNKNOWN_EMPLOYMENT = "nan"

_TERCILES = tuple(Fraction(step, 3) for step in range(4))


def employment_years(label: Column | str) -> Column:
    """Convert an employment length label to years, or null if the label is unrecognized."""
    return label_index(label, EMPLOYMENT_LABELS).cast("double")


def employment_band(years: Column) -> Column:
    return assign_band(years, EMPLOYMENT_CUTS, EMPLOYMENT_BANDS)


def credit_history_years(
    issue_date: Column | str, first_credit_date: Column | str
) -> Column:
    """Return calendar years from the first credit line to loan issue; null if either date is null.

    Credit line dates before 1969 are parsed as future dates, so negative results are clamped to 0.
    """
    years = F.year(issue_date) - F.year(first_credit_date)
    return F.when(years < 0, 0.0).otherwise(years)


def loan_income_ratio() -> Column:
    """Return the ratio of loan amount to annual income; null if income is missing or zero."""
    return finite(F.try_divide("loan_amnt", "annual_inc"))


@dataclass(frozen=True)
class FeatureRules:
    """Fitted medians of the derived features, and income bin edges (min, terciles and max)."""

    fills: FillValues
    income_edges: list[float | None]

    @classmethod
    def fit(cls, cleaned: DataFrame, edges_only: bool = False) -> "FeatureRules":
        derived = {} if edges_only else _derived_feature_exprs()
        exprs = derived | {"annual_inc": F.col("annual_inc")}
        quantiles = exact_quantiles(cleaned, exprs, (MEDIAN, *_TERCILES))
        income_quantiles = quantiles["annual_inc"]
        edges = [income_quantiles.interpolated(fraction) for fraction in _TERCILES]
        if income_quantiles.count and len(set(edges)) < len(edges):
            raise UnusableDataError(
                f"incomes are too alike for three bands; the edges are {edges}"
            )
        return cls(
            {name: quantiles[name].interpolated(MEDIAN) for name in derived}, edges
        )

    def require_rows(self) -> "FeatureRules":
        """Return self, or raise `UnusableDataError` if the rules were fitted on an empty table."""
        if None in self.income_edges:
            raise UnusableDataError("no loan is left after cleaning")
        return self

    def income_band(self) -> Column:
        cuts = [double(edge) for edge in self.income_edges[1:-1]]
        return assign_band(F.col("annual_inc"), cuts, INCOME_BANDS)

    def apply(self, cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Transform cleaned loans into `id`, the `keep` columns, `label` and the features."""
        imputed = fill(cleaned.withColumns(_derived_feature_exprs()), self.fills)
        employment = employment_band(F.col("emp_length_years"))
        derived = imputed.withColumns(
            {
                "label": (F.col("loan_status") == CHARGED_OFF.lower()).cast("int"),
                "employment_category": F.coalesce(
                    employment, F.lit(UNKNOWN_EMPLOYMENT)
                ),
                "monthly_income": F.col("annual_inc") / 12,
                "income_category": self.income_band(),
                "issue_year": F.year("issue_d"),
                "issue_month": F.month("issue_d"),
            }
        )
        return select_features(derived, ["id", *keep, "label"])


def select_features(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Select `leading_columns`, then the features in model order, casting numerics to double."""
    require_columns(df, FEATURES, "the feature table")
    exprs = [
        f"double({name}) AS {name}" if name in NUMERIC_FEATURES else name
        for name in FEATURES
    ]
    return df.selectExpr(*leading_columns, *exprs)


def build_features(loans: DataFrame) -> DataFrame:
    """Build features from raw loans as a cheap projection over a materialized cleaned table."""
    cleaned = stage(clean(loans), "cleaned")
    return FeatureRules.fit(cleaned).apply(cleaned)


def run_features(workspace: Workspace) -> DataFrame:
    """Load the cleaned table, then compute and save the feature table and income bin edges."""
    cleaned = workspace.load(CLEAN_TABLE, "the preprocess stage")
    rules = FeatureRules.fit(
        require_columns(cleaned, CLEAN_COLUMNS, "the cleaned table")
    )
    log.info("income edges: %s", rules.income_edges)
    workspace.save_document(INCOME_EDGES, rules.income_edges)
    return workspace.save(FEATURE_TABLE, rules.apply(cleaned))


def engineer_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the loan book, then derive and save the label, features and income bin edges."""
    workspace = Workspace.open(spark, output)
    run_cleaning(read_loans(spark, tables), workspace)
    return run_features(workspace)


def income_tercile_edges(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the income bands for scoring; return each band's loan count and default rate."""
    cleaned = clean(read_loans(spark, tables), ["annual_inc"])
    rules = FeatureRules.fit(cleaned, edges_only=True).require_rows()
    Workspace.open(spark, output).save_document(INCOME_EDGES, rules.income_edges)
    bands = []
    for name, (lower, upper) in zip(INCOME_BANDS, pairwise(rules.income_edges)):
        label = F.when(rules.income_band() == name, F.col("label"))
        bands.append(
            F.struct(
                F.lit(name).alias("income_category"),
                F.lit(lower).alias("lower_edge"),
                F.lit(upper).alias("upper_edge"),
                F.count(label).alias("loans"),
                F.avg(label).alias("default_rate"),
            )
        )
    return cleaned.agg(F.array(*bands).alias("bands")).select(F.inline("bands"))


def features_fitted_on_train(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split first, then fit fill values, outlier bounds and bin edges on the training set only.

    Test loans get the same imputation and derived features but are never filtered out, so models
    are evaluated on representative data.
    """
    split = with_train_test_split(
        stage_resolved(read_loans(spark, tables)), "id", "label"
    )
    train = stage(split.filter(F.col("side") == TRAIN), "train")
    cleaning_rules = CleaningRules.fit(train)
    feature_rules = FeatureRules.fit(cleaning_rules.apply(train)).require_rows()
    workspace = Workspace.open(spark, output)
    workspace.save_document("cleaning_rules", asdict(cleaning_rules))
    workspace.save_document("feature_rules", asdict(feature_rules))
    cleaned = cleaning_rules.prepare(split).filter(
        (F.col("side") == TEST) | cleaning_rules.accepts()
    )
    return feature_rules.apply(cleaned, ["side"])


def _derived_feature_exprs() -> dict[str, Column]:
    """Return expressions for the nullable derived features that need median imputation."""
    return {
        "emp_length_years": employment_years("emp_length"),
        "credit_history_years": credit_history_years("issue_d", "earliest_cr_line"),
        "loan_income_ratio": loan_income_ratio(),
    }
