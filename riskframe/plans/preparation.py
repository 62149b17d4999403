"""Model input preparation: train/test split and feature encoding fitted on the training set."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.models.champion import SPLIT_TABLE
from riskframe.models.encoding import Encoding
from riskframe.operators.lookups import join_lookup
from riskframe.operators.ordered import sum_before
from riskframe.operators.splitting import TEST, TRAIN, with_train_test_split
from riskframe.plans.cleaning import clean
from riskframe.plans.features import build_features
from riskframe.plans.loans import read_loans
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskframe.sources.scratch import stage
from riskframe.sources.workspace import Workspace

_MISSING_MONTH = -1


def split_features(loans: DataFrame) -> DataFrame:
    """Build features from raw loans and add the train/test assignment as `side`."""
    return with_train_test_split(build_features(loans), "id", "label")


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("side") == TRAIN).drop("side")


def held_out_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("side") == TEST).drop("side")


def stratified_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create and save a deterministic 80/20 train/test split, stratified by label."""
    split = split_features(read_loans(spark, tables))
    saved = Workspace.open(spark, output).save(SPLIT_TABLE, split, by=("side",))
    return saved.select("id", "label", "side")


def fit_preprocessor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the fill values, scaling and category lists using only the training set."""
    train = training_rows(split_features(read_loans(spark, tables)))
    encoding = Encoding.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    encoding.save(Workspace.open(spark, output).folder("encoding"))
    return encoding.table()


def encode_features(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the fitted encoding to all loans: impute, standardize and flag known categories."""
    split = split_features(read_loans(spark, tables))
    encoding = Encoding.fit(
        training_rows(split), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    encoded = encoding.with_active_indicators(split)
    return encoded.select("id", "side", *NUMERIC_FEATURES, "active")


def split_member_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Find test loans whose borrower also has training loans; this leakage can inflate metrics.

    Loans are pre-aggregated by borrower and issue month to avoid a loan-level self-join. Even a
    skewed key, such as a pooled account with a third of all loans, yields at most 1,201 rows.
    """
    month = F.coalesce(
        F.year("issue_d") * 12 + F.month("issue_d"), F.lit(_MISSING_MONTH)
    )
    cleaned = clean(read_loans(spark, tables), ["issue_d"], keep=["member_id"])
    loans = stage(
        cleaned.select("id", "member_id", "label", month.alias("month")), "members"
    )
    split = with_train_test_split(loans, "id", "label")
    is_train = F.col("side") == TRAIN
    monthly_counts = (
        split.dropna(subset="member_id")
        .groupBy("member_id", "month")
        .agg(
            F.count_if(is_train).alias("loans"),
            F.count_if(is_train & (F.col("label") == 1)).alias("defaults"),
            F.bool_or(~is_train).alias("is_asked_for"),
        )
    )
    member_window = Window.partitionBy("member_id")
    later_loan_count = sum_before("loans", member_window.orderBy(F.desc("month")))
    counts = {
        "train_loans": F.sum("loans").over(member_window),
        "train_defaults": F.sum("defaults").over(member_window),
        "later_train_loans": F.when(F.col("month") != _MISSING_MONTH, later_loan_count),
    }
    overlaps = monthly_counts.withColumns(counts).filter(
        "is_asked_for AND train_loans > 0"
    )
    keys = ["member_id", "month"]
    matched = join_lookup(
        held_out_rows(split), overlaps.select(*keys, *counts), keys, ["id"]
    )
    return matched.select("id", "member_id", "label", *counts).fillna(0, list(counts))
