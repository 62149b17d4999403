"""Test monitoring and portfolio jobs on small synthetic datasets against hand-computed results."""

import hashlib
from datetime import date, datetime
from math import exp, log, nan

import pytest

from riskframe.catalog import JOBS
from riskframe.schema import NUMERIC_FEATURES
from tests.odd_rows import APPLICATION
from tests.support import add_rows, collect_by_key

PAID = "Fully Paid"
LOST = "Charged Off"
RUNNING = "Current"


def _make_loan(number: int, status: str, **fields) -> dict:
    return APPLICATION | {"id": number, "member_id": 7, "loan_status": status} | fields


def _make_application(number: int, day: int | None = None, **fields) -> dict:
    return (
        APPLICATION
        | {"app_id": number, "submitted_at": day and datetime(2026, 1, day)}
        | fields
    )


def _make_loan_update(
    number: int, loan_id: int, day: int, status: str, **fields
) -> dict:
    timestamps = dict.fromkeys(["as_of", "arrived_at"], datetime(2026, 1, day))
    return _make_loan(loan_id, status, update_id=number, **timestamps) | fields


def _sigmoid(margin: float) -> float:
    return 1 / (1 + exp(-margin))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables with two registered scorecards.

    Run 1 has a constant margin of -1. Run 2, deployed on 10 January, has a margin of
    (dti - 14.5) / 2, plus 0.5 for grade "e", 2 for state "nv" and -0.25 for purpose "house".
    """
    bin_edges = {
        "income_min": 0.0,
        "income_cut1": 1.0,
        "income_cut2": 2.0,
        "income_max": 3.0,
    }
    models = [
        {"run_id": n, "model_label": "card", "intercept": n - 2.0, **bin_edges}
        for n in (1, 2)
    ]
    scaling = {"fill_value": 14.5, "center": 14.5, "spread": 2.0}
    weights = {("grade", "b"): 0, ("grade", "e"): 0.5}
    weights |= {("addr_state", "nv"): 2, ("purpose", "house"): -0.25}
    registry = {
        "saved_models": models,
        "numeric_terms": [
            {
                "run_id": n,
                "feature": name,
                "weight": float((n, name) == (2, "dti")),
                **scaling,
            }
            for n in (1, 2)
            for name in NUMERIC_FEATURES
        ],
        "category_terms": [
            {"run_id": 2, "feature": feature, "category": category, "weight": weight}
            for (feature, category), weight in weights.items()
        ],
        "deployments": [
            {"deploy_id": n, "run_id": n, "deployed_at": datetime(2026, 1, 5 * n)}
            for n in (1, 2)
        ],
    }

    def run_job(job_name: str, **tables: list[dict]):
        for table, rows in (registry | tables).items():
            add_rows(tmp_path, table, rows)
        return JOBS[job_name](spark, tmp_path)

    return run_job


def test_feature_drift_psi_for_week_above_baseline_range(run):
    loans = [_make_loan(n, PAID, dti=float(n)) for n in range(1, 11)] + [
        _make_loan(11, RUNNING, dti=99.0)
    ]
    applications = [_make_application(1, 5, dti=50.0)] * 2 + [
        _make_application(2, 11, dti=nan),
        _make_application(3),
    ]
    row = collect_by_key(
        run("feature_drift", loans=loans, applications=applications), "feature"
    )["dti"]
    bin_shares = [(0.5 / 7.5, 1.5 / 15.5)] * 9 + [
        (1.5 / 7.5, 1.5 / 15.5),
        (1.5 / 7.5, 0.5 / 15.5),
    ]
    assert (row["week_start"], row["applications"]) == (date(2026, 1, 5), 2)
    assert row["psi"] == pytest.approx(sum((a - b) * log(a / b) for a, b in bin_shares))


def test_detects_training_scoring_skew_in_three_features(run):
    overrides = [{}, {"term": "36.0"}, {"grade": " B"}, {"open_acc": None}]
    loans = [
        _make_loan(n, PAID, annual_inc=60_000.0 + n, **fields)
        for n, fields in enumerate(overrides)
    ]
    assert sorted(
        run("training_scoring_skew", loans=loans).filter("differing > 0").collect()
    ) == [
        ("grade", 4, 1, 0, 25.0),
        ("open_acc", 4, 1, 1, 25.0),
        ("term", 4, 1, 0, 25.0),
    ]


def test_detects_member_overlap_between_holdout_and_training_loans(run):
    holdout_id, *train_ids = sorted(
        range(3), key=lambda n: hashlib.md5(f"42:{n}".encode()).digest()
    )
    loans = [
        _make_loan(holdout_id, PAID),
        _make_loan(train_ids[0], PAID, issue_d="Apr-19"),
        _make_loan(train_ids[1], PAID, issue_d="Apr-19", member_id=8),
        *[_make_loan(3, LOST), _make_loan(4, LOST, issue_d="Feb-19")] * 2,
    ]
    assert run("split_member_overlap", loans=loans).collect() == [
        (holdout_id, 7, 0, 3, 2, 1)
    ]


def test_applications_are_scored_by_model_deployed_at_submission(run):
    applications = [
        _make_application(n, day, dti=16.5) for n, day in enumerate([None, 4, 9, 10])
    ]
    applications.append(_make_application(4, 20, int_rate="tbd"))
    assert sorted(run("score_as_deployed", applications=applications).collect()) == [
        (0, None, None, None),
        (1, None, None, None),
        (2, 1, PAID, 0.2689),
        (3, 2, LOST, 0.7311),
        (4, 2, None, None),
    ]


def test_unseen_grades_are_counted_case_insensitively(run):
    grades = ["B", "Z", "z", " b", None]
    applications = [
        _make_application(n, grade=grade) for n, grade in enumerate(grades)
    ] * 2
    unseen_df = run("unseen_categories", applications=applications).filter(
        "feature = 'grade'"
    )
    assert sorted(unseen_df.drop("feature").collect()) == [
        (" b", 1, 20, True),
        ("z", 2, 40, False),
    ]


def test_missing_values_are_imputed_but_unparseable_text_stays_missing(run):
    overrides = [{}, {}, {"term": None, "dti": nan}, {"term": "three years"}]
    missing_counts_df = run(
        "remaining_gaps",
        loans=[_make_loan(n, PAID, **fields) for n, fields in enumerate(overrides)],
    )
    rows = missing_counts_df.filter("filled + still_missing > 0").collect()
    assert sorted(rows) == [("dti", 4, 1, 0), ("term", 4, 1, 1)]


def test_decline_reasons_list_only_risk_factors_of_flagged_applications_and_mark_proxies(
    run,
):
    flagged = _make_application(
        1, dti=16.5, grade="E", addr_state="NV", purpose="house"
    )
    reasons_df = run(
        "decline_reasons",
        applications=[flagged, _make_application(2, dti=0.5, grade="E")],
    )
    assert sorted(reasons_df.collect()) == [
        (1, 1, "addr_state", 2.0, True),
        (1, 2, "dti", 1.0, False),
        (1, 3, "grade", 0.5, False),
    ]


def test_newly_resolved_loans_are_scored_from_earliest_version(run):
    loans = [
        _make_loan(1, RUNNING, dti=16.5),
        _make_loan(2, PAID),
        _make_loan(3, RUNNING, int_rate="tbd"),
    ]
    updates = [
        _make_loan_update(1, 1, 11, LOST, dti=0.0),
        _make_loan_update(2, 1, 20, LOST),
        _make_loan_update(3, 2, 6, LOST),
        _make_loan_update(4, 3, 6, LOST),
        _make_loan_update(5, 4, 6, PAID),
        _make_loan_update(6, 4, 1, RUNNING, dti=10.5, as_of=None),
        _make_loan_update(7, 5, 6, PAID),
        _make_loan_update(8, 5, 7, RUNNING),
    ]
    week_start = date(2026, 1, 5)
    mean_probability = (_sigmoid(1) + _sigmoid(-2)) / 2
    assert sorted(
        run("realized_performance", loans=loans, loan_updates=updates * 2).collect()
    ) == [
        (1, week_start, False, 2, 1, 0, 0, pytest.approx(_sigmoid(-1)), 0.5),
        (2, week_start, True, 2, 1, 1, 0, pytest.approx(mean_probability), 1.0),
    ]


@pytest.mark.parametrize("has_mapping", [True, False])
def test_open_loans_use_default_rate_of_resolved_loans_with_same_score(
    run, has_mapping
):
    # The default rate is 25% for loans with a dti of 10 and 50% for those with a dti of 20.
    outcomes = (
        [LOST, PAID, PAID, PAID, LOST, LOST, PAID, PAID] if has_mapping else [PAID] * 8
    )
    loans = [
        _make_loan(n, status, dti=10.0 + 10 * (n > 3))
        for n, status in enumerate(outcomes)
    ]
    loans += [
        _make_loan(10, RUNNING, dti=10.0, out_prncp=400.0, grade=" b"),
        _make_loan(11, PAID),
        _make_loan(
            12, RUNNING, int_rate="tbd", out_prncp=nan, grade=None, issue_d="soon"
        ),
    ]
    updates = [_make_loan_update(1, 11, 3, RUNNING, dti=20.0, out_prncp=1000.0)]
    risk_df = run("open_book_risk", loans=loans * 2, loan_updates=updates)
    scored, unscored = sorted(risk_df.collect())
    assert (scored[:5], unscored[:5]) == (
        ("b", 2019, 2, 0, 1400.0),
        ("unknown", 0, 1, 1, 0.0),
    )
    expected = pytest.approx((0.75, 600, 0, 0)) if has_mapping else (None,) * 4
    assert (*scored[5:], *unscored[5:]) == expected
