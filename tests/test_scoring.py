"""Tests for file scoring, model deployment and rollback, pricing and bias review."""

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError
from riskframe.models.registry import Registry
from riskframe.operators.columns import nan_to_null
from riskframe.plans import deployment, fairness, pricing, scoring
from riskframe.plans.file_scoring import ABSENT_COLUMN_DEFAULTS, score_file
from riskframe.plans.scoring_sql import WITH_SCORED_APPLICATIONS
from riskframe.sources.tables import local_table
from tests import brute_force
from tests.odd_rows import APPLICATION
from tests.support import add_rows, csv_rows, collect_by_key, sql_rows, table_rows


@pytest.fixture(scope="module")
def scorer(spark, tables):
    return Registry(spark, tables).serving_scorer()


def _write_csv(path, rows: list[dict]) -> str:
    with path.open("w", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def _score_with_sql(tables, applications: list[dict]) -> list[float | None]:
    add_rows(
        tables,
        "applications",
        [row | {"app_id": n} for n, row in enumerate(applications)],
    )
    scores = {
        row["key"]: row
        for row in sql_rows(f"{WITH_SCORED_APPLICATIONS} FROM scores", tables)
    }
    return [
        scores.get(n, {}).get("probability_of_default")
        for n in range(len(applications))
    ]


def test_score_file_preserves_all_rows_and_columns(
    spark, scorer, own_tables, tmp_path, output
):
    overrides = [{}, {"purpose": "unheard of", "dti": None}, {"int_rate": "tbd"}]
    rows = [
        {"note": f'{n}, "quoted"\nnext line\\', **APPLICATION, **override}
        for n, override in enumerate(overrides)
    ]
    source = _write_csv(tmp_path / "applications.csv", rows)
    for _ in range(2):
        score_file(spark, source, output, scorer)
    written = sorted(csv_rows(output / "scored"), key=lambda row: row["note"])
    assert list(written[0]) == [*rows[0], *scoring.RESULT_COLUMNS]
    assert [(row["note"], row["term"]) for row in written] == [
        (row["note"], row["term"]) for row in rows
    ]
    probabilities = [
        float(p) if (p := row["probability_of_default"]) else None for row in written
    ]
    assert probabilities == _score_with_sql(own_tables, rows)
    (rejected,) = csv_rows(output / "quarantine")
    assert rejected["reason"] == "bad_percent" and ",tbd," in rejected["record_text"]
    assert rejected["file_name"].endswith("applications.csv")


@pytest.mark.parametrize("marks", [True, False])
def test_score_file_handles_null_markers_and_quarantines_malformed_records(
    spark, scorer, own_tables, tmp_path, output, marks
):
    # Synthetic examples of common data entry errors.
    overrides = [
        {"loan_amnt": "$35000"},
        *({"revol_util": marker} for marker in ("", "NA", '""')),
    ]
    base_row = APPLICATION | {"mths_since_last_record": ""}
    lines = [
        ",".join(map(str, [n, *(base_row | override).values()]))
        for n, override in enumerate(overrides)
    ]
    source = tmp_path / "applications.csv"
    header = ",".join(["note", *APPLICATION])
    lines += [f"4{lines[1][1:]},surplus", "Total: 5 rows", header]
    source.write_text("\n".join([header, *lines]))
    scored = sorted(
        score_file(spark, str(source), output, scorer, missing_marks=marks).collect()
    )
    (null_score,) = _score_with_sql(own_tables, [APPLICATION | {"revol_util": None}])
    marker_score = null_score if marks else None
    probabilities = [row.probability_of_default for row in scored]
    assert probabilities == [
        None,
        null_score,
        marker_score,
        marker_score,
        None,
        None,
        None,
    ]
    assert Counter(row["reason"] for row in csv_rows(output / "quarantine")) == Counter(
        bad_number=2, field_count=2, bad_percent=0 if marks else 2
    )


def test_missing_columns_use_defaults(spark, scorer, own_tables, tmp_path):
    source = _write_csv(
        tmp_path / "sparse.csv", [{"loan_amnt": 5000, "emp_length_years": 7}]
    )
    scored = score_file(spark, source, None, scorer, multi_line=False).first()
    overrides = {
        "loan_amnt": 5000.0,
        "emp_length": "7 years",
        "mths_since_last_delinq": 0.0,
    }
    full_row = ABSENT_COLUMN_DEFAULTS | overrides
    add_rows(own_tables, "applications", [full_row | {"app_id": 1}])
    parsed_df = scoring.parse_applications(scoring.read_applications(spark, own_tables))
    features_df = scoring.scoring_features(
        parsed_df, scorer.income_edges(), F.lit(scoring.RUN_DATE), []
    )
    expected_df = scorer.with_probability(
        features_df.withColumn("has_mths_since_last_delinq", F.lit(1.0))
    )
    assert scored.probability_of_default == round(expected_df.first().probability, 4)


def test_scoring_requires_model_and_applications_file(spark, scorer, tmp_path):
    with pytest.raises(MissingInputError, match="no model"):
        Registry(spark, str(tmp_path)).serving_scorer()
    with pytest.raises(MissingInputError, match="no CSV file"):
        score_file(spark, str(tmp_path / "absent.csv"), None, scorer)
    with pytest.raises(MissingInputError, match="no header"):
        score_file(spark, _write_csv(tmp_path / "other.csv", [{"a": 1}]), None, scorer)


def test_rollback_is_idempotent_and_leaves_source_tables_unchanged(
    spark, tables, output
):
    deployments = table_rows(tables, "deployments")
    for _ in range(2):
        rollback = deployment.rollback_model(spark, tables, output).first()
    added = [row for row in table_rows(output, "deployments") if row not in deployments]
    assert [(row["run_id"], row["reason"]) for row in added] == [
        (rollback.to_run, "rollback")
    ]
    assert (
        Registry(spark, str(output)).serving_run()
        == rollback.to_run
        != rollback.from_run
    )
    assert table_rows(output, "saved_models") == table_rows(tables, "saved_models")
    assert table_rows(tables, "deployments") == deployments


def test_rollback_accepts_only_saved_runs(spark, tables):
    first_run = min(row["run_id"] for row in table_rows(tables, "saved_models"))
    assert (
        deployment.rollback_model(spark, tables, to_run=first_run).first().to_run
        == first_run
    )
    with pytest.raises(MissingInputError, match="run -1"):
        deployment.rollback_model(spark, tables, to_run=-1)


def test_published_scorecard_matches_fitted_model_and_is_promoted_if_better(
    spark, tables, output
):
    comparison = collect_by_key(
        deployment.publish_scorecard(spark, tables, output), "is_new"
    )
    new = comparison[True]
    old = comparison[False]
    registry = Registry(spark, str(output))
    assert new["in_service"] == (new["roc_auc"] > old["roc_auc"]) != old["in_service"]
    assert registry.serving_run() == (new if new["in_service"] else old)["run_id"]

    train, holdout = brute_force.split(tables)
    registry.deploy(new["run_id"], "promote")
    masked_cols = {
        name: F.when(F.col("id") % 2 == 0, F.col(name))
        for name in ("grade", "sub_grade")
    }
    features_df = nan_to_null(spark.createDataFrame(holdout)).withColumns(masked_cols)
    scored = registry.serving_scorer().with_probability(features_df).toPandas()
    imputed = scored.fillna({name: train[name].mode()[0] for name in masked_cols})
    assert scored.probability.tolist() == pytest.approx(
        brute_force.logistic_probabilities(train, imputed), abs=0.002
    )


def test_offer_covers_expected_loss_and_amortizes_loan(spark, tables):
    policy = pricing.DEFAULT_POLICY
    offers = pricing.risk_based_pricing(spark, tables).toPandas()
    assert sorted(offers.app_id) == sorted(
        {row["app_id"] for row in table_rows(tables, "applications")}
    )
    assert set(offers.decision) == {"offer", "decline", "refer"}
    assert (offers.offered_rate.notna() == (offers.decision == "offer")).all()
    for offer in offers[offers.decision == "offer"].itertuples():
        default_prob, monthly_rate = (
            offer.yearly_default_probability,
            offer.offered_rate / 1200,
        )
        expected_yield = (
            offer.offered_rate * (1 - default_prob)
            - 100 * policy.loss_given_default * default_prob
        )
        required_yield = (
            policy.funding_cost + policy.servicing_cost + policy.profit_margin
        )
        assert required_yield <= expected_yield < required_yield + 0.01
        present_value = sum(
            offer.offered_installment / (1 + monthly_rate) ** n
            for n in range(1, int(offer.term_months) + 1)
        )
        assert present_value == pytest.approx(
            offer.amount, abs=0.005 * offer.term_months
        )


def test_bias_review_flags_group_with_higher_decline_rate(spark):
    # Synthetic borrowers with decline rates of 50% in group x and 10% in group y.
    borrowers = [(n, "XY"[n % 2], "female", 30) for n in range(400)]
    declined = [n % 4 == 0 or n % 20 == 1 for n in range(400)]
    scores = [
        (1, "m", n, int(n % 7 == 0), 0.9 if declined[n] else 0.1) for n in range(400)
    ]
    review_df = fairness.bias_review(
        local_table(
            spark,
            scores,
            "run_id long, model_name string, loan_id long, label int, score double",
        ),
        spark.range(400).withColumn("member_id", F.col("id")),
        local_table(
            spark, borrowers, "member_id long, race string, sex string, age int"
        ),
    )
    groups = collect_by_key(review_df, "category")
    assert groups.keys() == {"x", "y", "female", "25 to 44"}
    assert groups["x"]["impact_ratio"] == pytest.approx(0.5 / 0.9)
    assert [name for name, row in groups.items() if row["flagged"]] == ["x"]
    assert [name for name, row in groups.items() if row["unequal_errors"]] == ["x"]


def test_bias_review_stays_within_false_alarm_rate_for_fair_model(spark):
    def hash_bucket(num_buckets: int, *columns: str):
        return F.pmod(F.xxhash64(F.lit(num_buckets), *columns), num_buckets)

    # Synthetic borrowers with four loans each, plus one pooled account. Each run makes a random
    # prediction per borrower and applies it to all of that borrower's loans.
    num_runs = 400
    member_id = F.greatest(F.floor(F.col("id") / 4), F.lit(50)).alias("member_id")
    loans_df = spark.range(2000).select("id", member_id)
    demographics = {
        name: hash_bucket(n, "member_id").cast("string")
        for name, n in (("race", 5), ("sex", 2))
    }
    borrowers_df = loans_df.drop("id").withColumns(
        demographics | {"age": 18 + hash_bucket(60, "member_id")}
    )
    scores_df = loans_df.withColumn(
        "run_id", F.explode(F.sequence(F.lit(1), F.lit(num_runs)))
    ).select(
        "run_id",
        F.lit("m").alias("model_name"),
        F.col("id").alias("loan_id"),
        F.lit(0).alias("label"),
        (hash_bucket(3, "run_id", "member_id") == 0).cast("double").alias("score"),
    )
    flagged_df = fairness.bias_review(scores_df, loans_df, borrowers_df).where(
        "unequal_errors"
    )
    assert (
        flagged_df.select("run_id").distinct().count()
        <= fairness.FALSE_ALARM_RATE * num_runs
    )
