"""Tests for ROC AUC, thresholds, calibration and reports against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import lookups, metrics, roc
from riskframe.operators.calibration import fit_calibration
from riskframe.plans import quality, quality_sql
from riskframe.sources.tables import local_table
from tests import brute_force
from tests.support import (
    add_rows,
    assert_same_rows,
    csv_rows,
    json_rows,
    collect_by_key,
    collect_rows,
    sample_rows,
    sql_rows,
)

ROWS = 3000


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    risk = rng.normal(size=ROWS)
    labels = (rng.random(ROWS) < brute_force.sigmoid(risk - 1)).astype(int)
    smooth = brute_force.sigmoid(risk / 2)
    scores = {
        "smooth": smooth,
        "tied": brute_force.sigmoid(3 * risk).round(1),
        "hot": np.where(rng.random(ROWS) < 1 / 3, 0.5, smooth),
        "clustered": 0.5 + smooth * 1e-3,
        "separated": labels * 0.5 + smooth / 4,
    }
    groups = [
        pd.DataFrame({"model": m, "label": labels, "score": s})
        for m, s in scores.items()
    ]
    return pd.concat(
        [*groups, pd.DataFrame({"model": "one class", "label": 0, "score": smooth[:9]})]
    )


@pytest.fixture(scope="module")
def areas(scored) -> dict:
    groups = scored[scored.model != "one class"].groupby("model")
    return {
        model: brute_force.roc_auc(rows.label, rows.score) for model, rows in groups
    }


def test_roc_auc_matches_pairwise_reference(spark, scored, areas, many_slices):
    results = collect_by_key(
        roc.roc_auc(spark.createDataFrame(scored), ["model"]), "model"
    )
    assert results.pop("one class")["roc_auc"] is None
    actual_aucs = {model: row["roc_auc"] for model, row in results.items()}
    assert actual_aucs == pytest.approx(areas, abs=1e-14)


def test_bounded_roc_auc_has_tight_bounds(spark, scored, areas):
    results = collect_by_key(
        roc.bounded_roc_auc(spark.createDataFrame(scored), ["model"]), "model"
    )
    assert results.pop("one class")["auc_estimate"] is None
    for model, row in results.items():
        assert (
            row["auc_low"] <= areas[model] <= row["auc_high"] <= row["auc_low"] + 0.005
        )
        assert row["auc_low"] <= row["auc_estimate"] <= row["auc_high"]


def test_approx_roc_auc_job_bounds_contain_exact_auc(spark, tables):
    exact = pd.DataFrame(sql_rows(quality_sql.MODEL_COMPARISON_SQL, tables))
    joined = quality.approx_roc_auc(spark, tables).toPandas().merge(exact, how="outer")
    assert (joined.positives + joined.negatives == joined.n).all()
    assert (
        joined.roc_auc.between(joined.auc_low - 1e-12, joined.auc_high + 1e-12)
        == joined.roc_auc.notna()
    ).all()


def test_auc_difference_and_std_error_match_pairwise_reference(
    spark, scored, many_slices
):
    model_a, model_b = (scored[scored.model == model] for model in ("hot", "tied"))
    paired = model_a.assign(
        score_a=model_a.score, score_b=model_b.score, key=range(ROWS)
    )
    result = roc.compare_roc_aucs(
        spark.createDataFrame(paired), ["model"], "key"
    ).first()
    diffs = brute_force.pairwise_wins(
        model_a.label, model_a.score
    ) - brute_force.pairwise_wins(model_b.label, model_b.score)
    variance = sum(
        diffs.mean(axis).var(ddof=1) / diffs.shape[1 - axis] for axis in (0, 1)
    )
    assert (result.auc_a - result.auc_b, result.std_error) == pytest.approx(
        (diffs.mean(), variance**0.5)
    )


@pytest.mark.parametrize(
    "name", ["roc_curve_points", "cost_threshold_choice", "risk_tiers"]
)
def test_threshold_sweeps_match_sql_with_many_slices(spark, tables, many_slices, name):
    expected = sql_rows(getattr(quality_sql, f"{name.upper()}_SQL"), tables)
    assert_same_rows(collect_rows(getattr(quality, name)(spark, tables)), expected)


def test_calibration_matches_maximum_likelihood_fit(spark, scored):
    results = collect_by_key(
        fit_calibration(spark.createDataFrame(scored), ["model"]), "model"
    )
    assert (
        results.pop("one class")["slope"] is results.pop("separated")["slope"] is None
    )
    for model, params in results.items():
        rows = scored[scored.model == model]
        clipped = rows.score.clip(1e-6, 1 - 1e-6)
        inputs = np.column_stack([np.log(clipped / (1 - clipped)), np.ones(ROWS)])
        expected = brute_force.fit_logistic(
            inputs, rows.label, np.ones(ROWS), penalty=0
        )
        assert [params["slope"], params["intercept"]] == pytest.approx(
            expected, rel=1e-7
        )


def test_calibration_handles_many_groups_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    # In every group, including null, predicted odds of 1/4 and 4 have observed odds of 1/2 and 2.
    df = spark.range(100_001).selectExpr(
        "nullif(id, 0) AS model",
        "stack(6, .2d, 0, .2d, 0, .2d, 1, .8d, 0, .8d, 1, .8d, 1) AS (score, label)",
    )
    params = fit_calibration(df, ["model"]).toPandas()
    assert len(params) == 100_001
    assert np.allclose(params.slope, 0.5) and np.allclose(params.intercept, 0)


def test_calibration_backtracks_after_overshooting(spark):
    counts = {(0, 0.5): 2000, (1, 0.5): 2, (0, 0.9): 1, (1, 0.9): 3}
    rows = [
        ("m", *label_score)
        for label_score, count in counts.items()
        for _ in range(count)
    ]
    df = local_table(spark, rows, "model string, label int, score double")
    fit = fit_calibration(df, ["model"]).first()
    assert (fit.intercept, fit.slope) == pytest.approx(
        (-np.log(1000), np.log(3000) / np.log(9))
    )


def test_mean_calibrated_score_equals_default_rate(spark, tables):
    params = quality.recalibrate_scores(spark, tables).toPandas().dropna()
    rows = quality.read_labelled_scores(spark, tables).toPandas().merge(params)
    clipped = rows.score.clip(1e-6, 1 - 1e-6)
    rows["mapped"] = brute_force.sigmoid(
        rows.intercept + rows.slope * np.log(clipped / (1 - clipped))
    )
    means = rows.groupby(["run_id", "model_name"])[["mapped", "default_rate"]].mean()
    assert len(means) > 5
    assert means.mapped.tolist() == pytest.approx(means.default_rate.tolist())


def test_metrics_match_known_confusion_matrix(spark):
    counts = {(0, 0.1): 4002, (0, 0.5): 2190, (1, 0.1): 374, (1, 0.5): 674}
    rows = [
        ("m", *label_score)
        for label_score, count in counts.items()
        for _ in range(count)
    ]
    df = local_table(spark, rows, "model string, label int, score double")
    metrics_df = metrics.binary_metrics(df, ["model"])
    actual = metrics_df.select("accuracy", "precision", "recall", "f1_score").first()
    assert actual == pytest.approx(
        (4676 / 7240, 674 / 2864, 674 / 1048, 1348 / 3912), abs=1e-15
    )
    report = collect_by_key(metrics.class_report(metrics_df, ["model"]), "line")
    f1_scores = {line: round(row["f1_score"], 2) for line, row in report.items()}
    assert f1_scores == {
        "0": 0.76,
        "1": 0.34,
        "accuracy": 0.65,
        "macro avg": 0.55,
        "weighted avg": 0.7,
    }


def test_writes_reports_for_each_run(spark, tables, output):
    ranked = (
        quality.model_comparison(spark, tables, output)
        .toPandas()
        .sort_values("model_rank")
    )
    quality.classification_report(spark, tables, output)
    for run_id, models in ranked.groupby("run_id"):
        partition, names = f"run_id={run_id}", models.model_name.tolist()
        assert [
            row["model_name"] for row in csv_rows(output / "model_report" / partition)
        ] == names
        (document,) = json_rows(output / "metrics" / partition)
        assert document["best_model"] == (
            names[0] if models.is_champion.any() else "unknown"
        )
        assert document["models"].keys() == set(names)
    (report_path,) = (
        output / "classification_reports/run_id=91/model_name=logistic"
    ).glob("*.txt")
    assert report_path.read_text().splitlines()[3].split() == [
        "1",
        "0.50",
        "1.00",
        "0.67",
        "3",
    ]


def test_metric_history_handles_incremental_and_duplicate_runs(
    spark, own_tables, tmp_path, output
):
    scores = sample_rows("holdout_scores")
    run_ids = sorted({row["run_id"] for row in scores})
    for batch_id, batch in enumerate([run_ids[2:], run_ids[:3]]):
        add_rows(
            tmp_path / f"lot{batch_id}",
            "holdout_scores",
            [r for r in scores if r["run_id"] in batch],
        )
        history_df = quality.metric_history(spark, tmp_path / f"lot{batch_id}", output)
    add_rows(own_tables, "holdout_scores", scores)
    assert_same_rows(
        collect_rows(history_df), sql_rows(quality_sql.METRIC_HISTORY_SQL, own_tables)
    )
