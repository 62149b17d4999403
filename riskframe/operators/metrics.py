"""Binary classification metrics at a threshold, computed for many groups of scored rows at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numbers import ratio_or_zero, integer_divide
from riskframe.operators.ordered import with_running_sums
from riskframe.operators.roc import CLASS_COUNTS, roc_auc, score_counts

# A score at or above this predicts label 1.
THRESHOLD = 0.5

# Confusion matrix cells, mapped to their (actual, predicted) labels.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def predicted(score: str = "score") -> Column:
    return (F.col(score) >= THRESHOLD).cast("int")


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count tn, fp, fn and tp for each group."""
    return scored.groupBy(*by).agg(
        *(
            F.count_if((F.col("label") == actual) & (predicted() == prediction)).alias(
                cell
            )
            for cell, (actual, prediction) in CONFUSION_CELLS.items()
        )
    )


def positive_class_ratios() -> dict[str, Column]:
    """Return precision, recall and f1_score from the confusion counts; 0 if a denominator is 0."""
    return _class_ratios("tp", "fp", "fn")


def binary_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's class counts, confusion matrix and `METRICS` in one scan."""
    label_counts = (F.col("negatives"), F.col("positives"))
    cells = {
        cell: F.when(predicted() == prediction, label_counts[actual]).otherwise(0)
        for cell, (actual, prediction) in CONFUSION_CELLS.items()
    }
    ratios = {"accuracy": _accuracy(), **positive_class_ratios()}
    metrics = roc_auc(scored, by, **cells).withColumns(ratios)
    return metrics.select(*by, *CLASS_COUNTS, *CONFUSION_CELLS, *METRICS)


def with_champion(
    metrics: DataFrame, partition_by: Sequence[str], name_column: str
) -> DataFrame:
    """Add `model_rank` by descending roc_auc, then ascending name, and `is_champion` for rank 1."""
    window = Window.partitionBy(*partition_by).orderBy(
        F.desc_nulls_last("roc_auc"), name_column
    )
    ranked = metrics.withColumn("model_rank", F.row_number().over(window))
    return ranked.withColumn(
        "is_champion", (F.col("model_rank") == 1) & F.isnotnull("roc_auc")
    )


def class_report(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return line, precision, recall, f1_score and support for each class, accuracy and averages."""
    class_0 = _class_ratios("tn", "fn", "fp")
    class_1 = positive_class_ratios()
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("fn") + F.col("tp")
    total = negatives + positives
    lines = {
        "0": [*class_0.values(), negatives],
        "1": [*class_1.values(), positives],
        "accuracy": [F.lit(None), F.lit(None), _accuracy(), total],
        "macro avg": [*((class_0[m] + class_1[m]) / 2 for m in class_0), total],
        "weighted avg": [
            *(
                (class_0[m] * negatives + class_1[m] * positives) / total
                for m in class_0
            ),
            total,
        ],
    }
    schema = "struct<line string, precision double, recall double, f1_score double, support long>"
    structs = [
        F.struct(F.lit(line), *values).cast(schema) for line, values in lines.items()
    ]
    return confusion.select(*by, F.inline(F.array(*structs)))


def min_cost_thresholds(
    scored: DataFrame, by: Sequence[str], miss_costs: Sequence[int]
) -> DataFrame:
    """Find the threshold that minimizes miss_cost * fn + fp for each false-negative cost.

    Ties go to the threshold that flags the fewest rows, and a null threshold flags none.
    `cost_at_half` is the cost at the default threshold.
    """
    sums = with_running_sums(
        score_counts(scored, by), by, [-F.col("score")], CLASS_COUNTS
    )
    candidates = sums.withColumn("miss_cost", F.explode(F.lit(list(miss_costs))))
    miss_cost = F.col("miss_cost")
    positives = F.col("positives_total")

    def build_candidate(threshold: Column, fp: Column, tp: Column) -> Column:
        return F.struct(
            (miss_cost * (positives - tp) + fp).alias("cost"),
            (fp + tp).alias("flagged"),
            threshold.alias("threshold"),
            fp.alias("fp"),
            (positives - tp).alias("fn"),
        )

    zero = F.lit(0).cast("long")
    null_candidate = build_candidate(F.lit(None).cast("double"), zero, zero)
    score_candidate = build_candidate(
        F.col("score"), F.col("negatives_so_far"), F.col("positives_so_far")
    )
    false_negative_cost = miss_cost * F.col("positives")
    baseline_cost = F.when(predicted() == 1, F.col("negatives")).otherwise(
        false_negative_cost
    )
    best = candidates.groupBy(*by, "miss_cost").agg(
        F.min(F.least(null_candidate, score_candidate)).alias("best"),
        F.sum(baseline_cost).alias("cost_at_half"),
    )
    best_fields = [f"best.{name}" for name in ("threshold", "fp", "fn", "cost")]
    return best.select(*by, "miss_cost", *best_fields, "cost_at_half")


def score_tiers(scored: DataFrame, by: Sequence[str], num_tiers: int) -> DataFrame:
    """Bucket rows into tiers of about equal size by ascending score; tied scores share a tier.

    Each tier has rows, positives, min_score, max_score, mean_score and `captured`, the fraction of
    the group's positives in that tier or a higher one.
    """
    counts = score_counts(scored, by).withColumn(
        "rows", F.col("positives") + F.col("negatives")
    )
    sums = with_running_sums(counts, by, ["score"], ["rows", "positives"])
    rows = F.col("rows")
    score = F.col("score")
    positives = F.col("positives")
    tier = 1 + integer_divide(
        num_tiers * (F.col("rows_so_far") - rows), F.col("rows_total")
    )
    positives_at_or_above = (
        F.col("positives_total") - F.col("positives_so_far") + positives
    )
    return sums.groupBy(*by, tier.cast("int").alias("tier")).agg(
        F.sum(rows).alias("rows"),
        F.sum(positives).alias("positives"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        (F.sum(score * rows) / F.sum(rows)).alias("mean_score"),
        F.max(F.try_divide(positives_at_or_above, "positives_total")).alias("captured"),
    )


def _accuracy() -> Column:
    return ratio_or_zero(F.col("tn") + F.col("tp"), sum(map(F.col, CONFUSION_CELLS)))


def _class_ratios(tp_column: str, fp_column: str, fn_column: str) -> dict[str, Column]:
    tp = F.col(tp_column)
    fp = F.col(fp_column)
    fn = F.col(fn_column)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
