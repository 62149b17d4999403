"""Platt scaling: a per-group linear fit in log odds that calibrates scores to observed rates.

All groups are fitted together by Newton's method. One aggregation over the distinct scores gives
every group's gradient and Hessian, so the number of passes does not grow with the group count.
The fits are staged as a table between passes, so there is no limit on the number of groups.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import logit, sigmoid
from riskframe.operators.lookups import Measured, measure
from riskframe.operators.roc import score_counts
from riskframe.sources.scratch import stage

log = logging.getLogger(__name__)

_MAX_PASSES = 100
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-11

# Each fit is parameterized by its value at the group's mean log odds (`level`) and its slope.
_COEFFICIENTS = ("level", "slope")


def fit_calibration(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's n, mean_score, positive_rate and maximum-likelihood slope and intercept.

    Both coefficients are null if the classes' scores do not overlap, as no finite optimum exists.
    """
    counts = score_counts(scored, by).withColumns(
        {"rows": F.col("positives") + F.col("negatives"), "z": logit(F.col("score"))}
    )
    counts = stage(counts.withColumn("group", F.struct(*by)).drop(*by), "score-counts")
    fits = _stage_fits(_init_fits(counts))
    for _ in range(_MAX_PASSES):
        if not fits.totals["moving"]:
            break
        fits = _stage_fits(_update_fits(fits.rows, _evaluate_loss(counts, fits)))
    else:
        log.warning(
            "calibration stopped after %d passes without converging", _MAX_PASSES
        )
    intercept = (F.col("level") - F.col("slope") * F.col("center")).alias("intercept")
    return fits.rows.select(
        "group.*", "n", "mean_score", "positive_rate", "slope", intercept
    )


def _stage_fits(fits: DataFrame) -> Measured:
    return measure(stage(fits, "lines"), moving=F.count_if("is_moving"))


def _init_fits(counts: DataFrame) -> DataFrame:
    """Return each group's statistics, initial coefficients and solver state (last step and loss)."""
    rows, z = F.col("rows"), F.col("z")
    positive_z, negative_z = (
        F.when(F.col(name) > 0, z) for name in ("positives", "negatives")
    )
    overlaps = (F.max(positive_z) > F.min(negative_z)) & (
        F.max(negative_z) > F.min(positive_z)
    )
    return counts.groupBy("group").agg(
        F.sum(rows).alias("n"),
        (F.sum(rows * F.col("score")) / F.sum(rows)).alias("mean_score"),
        (F.sum("positives") / F.sum(rows)).alias("positive_rate"),
        (F.sum(rows * z) / F.sum(rows)).alias("center"),
        F.when(overlaps, F.log(F.sum("positives")) - F.log(F.sum("negatives"))).alias(
            "level"
        ),
        F.when(overlaps, 0.0).alias("slope"),
        *(F.lit(0.0).alias(f"{coef}_step") for coef in _COEFFICIENTS),
        F.lit(math.inf).alias("loss_before"),
        overlaps.alias("is_moving"),
    )


def _evaluate_loss(counts: DataFrame, fits: Measured) -> DataFrame:
    """Compute the log loss, gradient and Hessian of each fit that has not yet converged."""
    active = replace(
        fits,
        rows=fits.rows.filter("is_moving").select("group", "center", *_COEFFICIENTS),
    )
    joined = active.onto(counts, ["group"], spread_by=["score"], how="inner")
    x = F.col("z") - F.col("center")
    rows = F.col("rows")
    positives = F.col("positives")
    margin = F.col("level") + F.col("slope") * x
    residual = positives - rows * sigmoid(margin)
    weight = rows * sigmoid(margin) * sigmoid(-margin)
    misclassified = F.when(margin > 0, F.col("negatives")).otherwise(positives)
    loss = rows * F.log1p(F.exp(-F.abs(margin))) + misclassified * F.abs(margin)
    terms = {
        "loss": loss,
        "g0": residual,
        "g1": residual * x,
        "h00": weight,
        "h01": weight * x,
        "h11": weight * x * x,
    }
    return joined.groupBy("group").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )


def _update_fits(fits: DataFrame, loss_terms: DataFrame) -> DataFrame:
    """Apply a Newton step to each fit, or backtrack half of the last step if the loss increased."""
    is_worse = F.col("loss") > F.col("loss_before") * (1 + _LOSS_TOLERANCE)
    updates = {
        "loss_before": F.when(~is_worse, F.col("loss")).otherwise(F.col("loss_before"))
    }
    is_active = is_worse
    for coef, step in zip(_COEFFICIENTS, _newton_step(), strict=True):
        current = F.col(coef)
        half_step = F.col(f"{coef}_step") / 2
        updates[coef] = (
            F.when(is_worse, current - half_step)
            .when(~is_worse, current + step)
            .otherwise(current)
        )
        updates[f"{coef}_step"] = F.when(is_worse, half_step).otherwise(step)
        is_active |= F.abs(step) > _STEP_TOLERANCE * (1 + F.abs(current))
    updated = fits.join(loss_terms, "group", "left").withColumns(
        updates | {"is_moving": is_active}
    )
    return updated.select(fits.columns)


def _newton_step() -> tuple[Column, Column]:
    g0, g1, h00, h01, h11 = map(F.col, ("g0", "g1", "h00", "h01", "h11"))
    determinant = h00 * h11 - h01 * h01
    return (
        F.try_divide(h11 * g0 - h01 * g1, determinant),
        F.try_divide(h00 * g1 - h01 * g0, determinant),
    )
