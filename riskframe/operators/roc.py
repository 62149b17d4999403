"""ROC curves and AUC, computed for many groups of scored rows at once.

Scored rows have a `label` of 0 or 1 and a non-null `score`. Rows are aggregated by score before
sorting, so frequent ties reduce the work, and positive-negative pairs are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numbers import exact_product
from riskframe.operators.lookups import join_lookup
from riskframe.operators.ordered import (
    SLICE_COLUMN,
    sliced,
    sum_before,
    with_neighbours,
    with_running_sums,
)
from riskframe.operators.quantiles import estimated_quantiles
from riskframe.sources.scratch import stage

CLASS_COUNTS = ("positives", "negatives")

# The approximate AUC splits the positives into 2^9 buckets, assigned by a 9-step binary search.
_SEARCH_STEPS = 9


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct score of each group."""
    label = F.col("label")
    return scored_df.groupBy(*by, "score").agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str], **extra_sums: Column) -> DataFrame:
    """Return positives, negatives and the exact roc_auc per group; tied pairs count as half.

    The AUC is null if a class is absent. Concordant pairs are counted within each score slice,
    then between its positives and the negatives of all lower slices. `extra_sums` are
    expressions over `score_counts` that are summed in the same aggregation.
    """
    sums = [F.sum(name).alias(name) for name in (*CLASS_COUNTS, *extra_sums)]
    positives = F.col("positives")
    counts_df = sliced(score_counts(scored_df, by), by, ["score"]).withColumns(
        extra_sums
    )

    lower_in_slice = sum_before(
        "negatives", Window.partitionBy(SLICE_COLUMN, *by).orderBy("score")
    )
    twice_u = exact_product(positives, 2 * lower_in_slice + F.col("negatives"))
    per_slice = counts_df.withColumn("half_wins", twice_u).groupBy(SLICE_COLUMN, *by)
    per_slice = per_slice.agg(F.sum("half_wins").alias("half_wins"), *sums)

    in_lower_slices = sum_before(
        "negatives", Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    )
    twice_u = F.col("half_wins") + exact_product(positives, 2 * in_lower_slices)
    per_group = per_slice.withColumn("half_wins", twice_u).groupBy(*by)
    per_group = per_group.agg(*sums, F.sum("half_wins").alias("half_wins"))
    return per_group.withColumn(
        "roc_auc", _auc_from_half_wins(F.col("half_wins"))
    ).drop("half_wins")


def roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve as point_no, threshold, fp, tp, fpr and tpr.

    The curve starts at the origin, with a null threshold. An intermediate threshold is dropped
    if its fp and tp increments equal those of the next threshold.
    """
    score_desc = [-F.col("score")]
    delta = F.struct(*CLASS_COUNTS)
    deltas_df = with_neighbours(score_counts(scored_df, by), by, score_desc, delta)
    is_corner = F.isnull("previous") | ~F.col("next").eqNullSafe(delta)
    flagged_df = deltas_df.withColumn("corners", is_corner.cast("int")).drop(
        "previous", "next"
    )
    cumulative_df = with_running_sums(
        flagged_df, by, score_desc, [*CLASS_COUNTS, "corners"]
    )
    corners_df = cumulative_df.filter("corners = 1")

    point = F.struct("corners_so_far", "score", "negatives_so_far", "positives_so_far")
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0))
    point_schema = "struct<point_no: long, threshold: double, fp: long, tp: long>"
    point = point.cast(point_schema)
    origin = origin.cast(point_schema)
    points = F.when(F.col("corners_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    curve_df = corners_df.select(
        *by, F.inline(points), "negatives_total", "positives_total"
    )
    rates = {
        "fpr": F.try_divide("fp", "negatives_total"),
        "tpr": F.try_divide("tp", "positives_total"),
    }
    return curve_df.withColumns(rates).drop("negatives_total", "positives_total")


def bounded_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return positives, negatives, auc_estimate, auc_low and auc_high without sorting the scores.

    Scores are bucketed at and between approximate quantiles of the positives. Only pairs within
    one open interval have an unknown order, and an interval holds under 0.3% of the positives for
    any score distribution, so the bounds are no further apart than that.
    """
    scored_df = stage(scored_df.select(*by, "label", "score"), "scores")
    num_buckets = 2**_SEARCH_STEPS
    quantiles = estimated_quantiles(
        "score", [i / num_buckets for i in range(1, num_buckets)]
    )
    edges_df = scored_df.filter("label = 1").groupBy(*by).agg(quantiles.alias("edges"))
    indexed_df = join_lookup(scored_df, edges_df, by, ["score"]).withColumn(
        "below", F.lit(0)
    )
    index, score = F.col("below"), F.col("score")
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        is_above = F.get("edges", index + (step - 1)) < score
        indexed_df = indexed_df.withColumn(
            "below", F.when(is_above, index + step).otherwise(index)
        )
    # Even bucket IDs are the open intervals; odd IDs are the edges themselves.
    bucket_id = 2 * index + F.get("edges", index).eqNullSafe(score).cast("int")
    buckets_df = score_counts(indexed_df.withColumn("score", bucket_id), by)

    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = sum_before("negatives", Window.partitionBy(*by).orderBy("score"))
    pair_counts = {
        "half_wins": exact_product(positives, 2 * negatives_below + negatives),
        "undecided": exact_product(positives, negatives * (1 - score % 2)),
    }
    sums = [F.sum(name).alias(name) for name in (*CLASS_COUNTS, *pair_counts)]
    twice_u = F.col("half_wins")
    ambiguous_pairs = F.col("undecided")
    return (
        buckets_df.withColumns(pair_counts)
        .groupBy(*by)
        .agg(*sums)
        .select(
            *by,
            *CLASS_COUNTS,
            _auc_from_half_wins(twice_u).alias("auc_estimate"),
            _auc_from_half_wins(twice_u - ambiguous_pairs).alias("auc_low"),
            _auc_from_half_wins(twice_u + ambiguous_pairs).alias("auc_high"),
        )
    )


def compare_roc_aucs(paired_df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Compute paired AUCs for `score_a` and `score_b` and the standard error of their difference.

    Implements the test of DeLong, DeLong and Clarke-Pearson (1988) using ranks instead of pairs.
    Returns positives, negatives, auc_a, auc_b and std_error, which is null if either class has
    fewer than two rows.
    """
    unpivoted_df = stage(
        paired_df.unpivot([*by, key, "label"], ["score_a", "score_b"], "side", "score"),
        "pairs",
    )
    group_cols = [*by, "side"]
    ranks_df = with_running_sums(
        score_counts(unpivoted_df, group_cols), group_cols, ["score"], CLASS_COUNTS
    )
    placements_df = ranks_df.selectExpr(
        *group_cols,
        "score",
        "try_divide(negatives_so_far - negatives / 2, negatives_total) AS of_positive",
        "try_divide(positives_total - positives_so_far + positives / 2, positives_total)"
        " AS of_negative",
    )
    is_positive = F.col("label") == 1
    placement = F.when(is_positive, F.col("of_positive")).otherwise(
        F.col("of_negative")
    )
    joined_df = join_lookup(unpivoted_df, placements_df, [*group_cols, "score"], [key])
    pivoted_df = joined_df.groupBy(*by, key, "label").agg(
        *(
            F.max(F.when(F.col("side") == f"score_{side}", placement)).alias(side)
            for side in "ab"
        )
    )
    placement_diff = F.col("a") - F.col("b")

    def variance_of_mean(condition: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(condition, placement_diff)), F.count_if(condition)
        )

    return pivoted_df.groupBy(*by).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.avg(F.when(is_positive, F.col("a"))).alias("auc_a"),
        F.avg(F.when(is_positive, F.col("b"))).alias("auc_b"),
        F.sqrt(variance_of_mean(is_positive) + variance_of_mean(~is_positive)).alias(
            "std_error"
        ),
    )


def _auc_from_half_wins(twice_u: Column) -> Column:
    """Compute the AUC from twice the Mann-Whitney U statistic (the `half_wins` column)."""
    num_pairs = exact_product(F.col("positives"), F.col("negatives"))
    return F.try_divide(twice_u.cast("double"), 2 * num_pairs.cast("double"))
