"""Edge-case rows for every table. All data is synthetic, including the corrupted text."""

import json
from datetime import datetime, timedelta
from math import inf, nan

from riskframe.schema import APPLICATION_FIELDS

APPLICATION = {
    "loan_amnt": 9000.0,
    "term": " 36 months",
    "int_rate": "12.25%",
    "installment": 300.0,
    "annual_inc": 60000.0,
    "dti": 14.5,
    "delinq_2yrs": 0.0,
    "inq_last_6mths": 2.0,
    "open_acc": 7.0,
    "pub_rec": 0.0,
    "revol_bal": 6400.0,
    "revol_util": "38%",
    "total_acc": 19.0,
    "pub_rec_bankruptcies": 0.0,
    "mths_since_last_delinq": 20.0,
    "mths_since_last_record": None,
    "emp_length": "4 years",
    "grade": "B",
    "sub_grade": "B4",
    "home_ownership": "OWN",
    "verification_status": "Verified",
    "purpose": "car",
    "addr_state": "NY",
    "issue_d": "Mar-19",
    "earliest_cr_line": "Aug-04",
}

EVENT_TIME = datetime(2026, 1, 20)

_EDGE_CASE_FIELDS = [
    {},
    dict.fromkeys(APPLICATION_FIELDS),
    {"annual_inc": nan, "dti": inf, "revol_bal": -inf, "mths_since_last_delinq": nan},
    {"annual_inc": 0.0, "dti": -0.0},
    {"annual_inc": -5.0},
    {"annual_inc": 9e15, "revol_bal": 1e12},
    {"term": "36.0", "int_rate": " 12.25 %\t", "revol_util": "+.5e1"},
    {"term": "three years", "revol_util": "12,5%"},
    {"term": "99999999999 months", "int_rate": "tbd"},
    {"issue_d": "19-Mar", "earliest_cr_line": "Jan-62"},
    {"issue_d": "dEC-21", "earliest_cr_line": "Jan-68"},
    {"issue_d": " Mar-19", "earliest_cr_line": "Jan-69"},
    {"grade": " b\n", "purpose": "", "addr_state": " ny", "emp_length": " 10+ YEARS"},
    {
        "grade": " ",
        "home_ownership": "Propriété",
        "purpose": 'a "quoted",\\ one',
        "emp_length": "n/a",
    },
]
_EDGE_CASE_APPLICATIONS = [APPLICATION | fields for fields in _EDGE_CASE_FIELDS]
_STATUSES = ("Fully Paid", "Charged Off", "fully paid", None)

_LOANS = [
    {"id": -n, "member_id": (None, 7)[n % 3 > 0], "loan_status": status, **fields}
    for n, (status, fields) in enumerate(
        (
            (status, fields)
            for status in _STATUSES
            for fields in _EDGE_CASE_APPLICATIONS
        ),
        start=1,
    )
]

# Updates with tied, null and older timestamps, for one existing loan and one new loan.
_UPDATES = [
    loan
    | {
        "id": -1 - 900 * (n % 2),
        "update_id": -n,
        "as_of": as_of,
        "arrived_at": EVENT_TIME,
    }
    for n, (loan, as_of) in enumerate(
        zip(
            _LOANS[::5],
            [EVENT_TIME] * 4 + [None] * 2 + [EVENT_TIME - timedelta(days=7)] * 2,
        ),
        start=1,
    )
]

_REQUEST_BODIES = [
    json.dumps(APPLICATION),
    json.dumps(APPLICATION),
    json.dumps(
        APPLICATION | {"loan_amnt": " 9e3 ", "int_rate": 12.25, "extra": {"a": [1]}}
    ),
    json.dumps(APPLICATION | {"loan_amnt": 0, "dti": None, "grade": 3, "term": "06"}),
    json.dumps(APPLICATION)[:-9],
    *("{}", "[]", "null", "", None),
]
_BATCH_BODIES = [
    f'{{"applications": {payload}}}' for payload in ("[]", "null", "{}", "[1, null]")
]

# Runs with a single class, a constant score, and out-of-range or missing values.
_SCORES = [
    *({"run_id": 90, "actual": 1, "probability": n / 4} for n in range(5)),
    *({"run_id": 91, "actual": n % 2, "probability": 0.5} for n in range(6)),
    *(
        {"run_id": 91, "actual": 1, "probability": p}
        for p in (nan, inf, None, -0.1, 1.5)
    ),
    *({"run_id": 92, "actual": actual, "probability": 0.25} for actual in (None, 2)),
]

_DISTINCT_ROWS = {
    "loans": _LOANS,
    "loan_updates": _UPDATES,
    "applications": [
        {
            "app_id": -n,
            "submitted_at": (EVENT_TIME, None, datetime(2001, 1, 1))[n % 3],
            **fields,
        }
        for n, fields in enumerate(_EDGE_CASE_APPLICATIONS, start=3)
    ],
    "score_requests": [
        {"request_id": -n, "received_at": EVENT_TIME, "body": body}
        for n, body in enumerate(_REQUEST_BODIES, 1)
    ],
    "batch_requests": [
        {"batch_id": -n, "received_at": EVENT_TIME, "body": body}
        for n, body in enumerate(
            [json.dumps({"applications": [APPLICATION] * 2}), *_BATCH_BODIES, None], 1
        )
    ],
    "holdout_scores": [
        {"model_name": model, "loan_id": -n, **score}
        for model in ("logistic", "random_forest")
        for n, score in enumerate(_SCORES, start=1)
    ],
}

# Duplicate the first row of each table hundreds of times to create a hot key.
EDGE_CASE_ROWS = {
    name: rows + rows[:1] * 300 for name, rows in _DISTINCT_ROWS.items()
} | {
    "loan_csv": [
        {
            "file_name": "ödd.csv",
            "record_no": n,
            "arrived_at": EVENT_TIME,
            "record_text": text,
        }
        for n, text in enumerate(["id,member_id", "", '1,"open', "é" * 10])
    ]
}
