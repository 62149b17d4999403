"""Test CSV record parsing and file ingestion. The malformed records are synthetic."""

import random

import pytest
from pyspark.sql.types import StructType

from riskframe.errors import UnusableDataError
from riskframe.plans.cleaning_sql import CLEAN_LOANS_SQL
from riskframe.plans.file_scoring import score_dropped_csv
from riskframe.plans.scoring import RESULT_COLUMNS
from riskframe.plans.scoring_sql import WITH_SCORED_APPLICATIONS
from riskframe.schema import LOAN_COLUMNS
from riskframe.session import with_setting
from riskframe.sources.csv_files import parse_records, read_records
from riskframe.sources.tables import local_table
from tests.brute_force import parse_csv_record
from tests.support import (
    add_rows,
    assert_same_rows,
    csv_rows,
    collect_rows,
    sql_rows,
    table_rows,
)

GOOD_RECORDS = {
    "1,plain,2.5": (1, "plain", 2.5),
    '" 2 ","a, ""b""\nc"," -1e2 "': (2, 'a, "b"\nc', -100.0),
    '3,"back\\",NA': (3, "back\\", None),
    '4,"n/a",""': (4, None, None),
    "5, NA ,": (5, " NA ", None),
    '6,5"" disk,1': (6, '5"" disk', 1.0),
    f'7,"{"long, " * 20_000}",1': (7, "long, " * 20_000, 1.0),
}
BAD_RECORDS = {
    '1,text,"2': "open_quote",
    '1,"text"",2': "open_quote",
    '1,text,2,"': "open_quote",
    "1,text": "field_count",
    "1,text,2,": "field_count",
    "NULL,text,2": "missing_key",
    "1.0,text,2": "bad_number",
    "1,text,$9000": "bad_number",
    "1,text, ": "bad_number",
    "1,text,inf": "bad_number",
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    records_df = local_table(spark, zip([*GOOD_RECORDS, *BAD_RECORDS]), "record string")
    schema = StructType.fromDDL("id long, note string, amount double")
    return {
        row.record: row[1:]
        for row in parse_records(records_df, "record", schema, "id").collect()
    }


def test_valid_records_preserve_field_values(parsed):
    assert {text: parsed[text] for text in GOOD_RECORDS} == {
        text: (*values, None) for text, values in GOOD_RECORDS.items()
    }


def test_malformed_records_report_error_code(parsed):
    assert {text: parsed[text][-1] for text in BAD_RECORDS} == BAD_RECORDS


def test_reads_multiline_records_across_partitions(spark, tmp_path):
    rng = random.Random(3)
    fields = ["plain", "", '5" disk', '""', '"a,b"']
    fields += ['"x\ny"', '"\n"', '"\n\n""\r\n,"', '",\n,""\n"']
    records = [",".join([str(n), *rng.choices(fields, k=3)]) for n in range(300)]
    records.insert(100, '300,"' + "longer than a split\n" * 60 + '",,')
    (tmp_path / "a.csv").write_bytes(
        "\n".join(["\ufeffid,a,a,", *records[:200]]).encode()
    )
    (tmp_path / "b.csv").write_bytes(
        "\r\n".join(["id,a,a,", *records[200:], "", ""]).encode()
    )
    with with_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
        header, records_df = read_records(spark, str(tmp_path))
    assert header == ["id", "a", "a_c2", "_c3"]
    assert sorted(row.record_text for row in records_df.collect()) == sorted(records)


def test_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,dti\n1,2\n")
    (tmp_path / "b.csv").write_text("dti,id\n2,1\n")
    with pytest.raises(UnusableDataError, match="different headers"):
        read_records(spark, str(tmp_path))


def test_csv_records_match_application_scores_or_are_quarantined(
    spark, tables, own_tables, output
):
    records = [
        row
        for row in table_rows(tables, "loan_csv")
        if row["record_no"] and row["record_text"]
    ]
    loans = [
        dict(zip(LOAN_COLUMNS, parse_csv_record(row["record_text"]) or ()))
        for row in records
    ]
    applications = [loan | {"app_id": n} for n, loan in enumerate(loans) if loan]
    add_rows(own_tables, "applications", applications)
    scored_rows = sql_rows(f"{WITH_SCORED_APPLICATIONS} FROM scores", own_tables)
    scores = {row["key"]: row for row in scored_rows}
    expected = [
        {
            "file_name": record["file_name"],
            "record_no": record["record_no"],
            "id": loan.get("id"),
            "status": (
                "scored" if n in scores else "bad_percent" if loan else "bad_record"
            ),
            **{name: scores.get(n, {}).get(name) for name in RESULT_COLUMNS},
        }
        for n, (record, loan) in enumerate(zip(records, loans))
    ]
    assert_same_rows(collect_rows(score_dropped_csv(spark, tables, output)), expected)
    assert list(csv_rows(output / "scored")[0]) == [*LOAN_COLUMNS, *RESULT_COLUMNS]
    assert sorted(
        row["record_text"] for row in csv_rows(output / "quarantine")
    ) == sorted(
        record["record_text"] for n, record in enumerate(records) if n not in scores
    )
