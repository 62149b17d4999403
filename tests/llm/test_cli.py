"""Test the corpus jobs CLI on the sample tables."""

import pytest

from riskframe.llm.cli import main
from tests.support import add_rows, sample_rows, sample_tables, parquet_rows

pytestmark = pytest.mark.usefixtures("spark")


def _run(job: str, output, tables=None) -> int:
    return main(
        [
            job,
            "--tables",
            str(tables or sample_tables("sf0.001")),
            "--output",
            str(output),
        ]
    )


def test_shards_are_written_alongside_result_and_not_overwritten(output):
    assert _run("corpus_shards", output) == 0
    assert _run("corpus_shards", output) == 1
    expected_ids = sorted(row["doc_id"] for row in sample_rows("documents"))
    for name in ("result", "shards"):
        assert (
            sorted(row["doc_id"] for row in parquet_rows(output / name)) == expected_ids
        )


def test_written_windows_contain_each_turn_once(output):
    assert _run("chat_windows", output) == 0
    n_new_turns = sum(
        row["n_turns"] - row["n_repeated"] for row in parquet_rows(output / "result")
    )
    assert n_new_turns == len(sample_rows("conversations"))


def test_rule_contributions_match_written_ledger(output):
    assert _run("rule_contributions", output) == 0
    n_short = sum(row["n_words"] < 50 for row in parquet_rows(output / "ledger"))
    rules = parquet_rows(output / "result")
    assert (
        n_short
        and [row["failed"] for row in rules if row["rule"] == "too_short"]
        == [n_short] * 3
    )


@pytest.mark.parametrize(
    "job", ["language_predictions", "quality_scores", "toxicity_scores"]
)
def test_saved_model_reproduces_scores_from_text_only(tmp_path, output, job):
    text_rows = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in sample_rows("documents")
    ]
    add_rows(tmp_path, "documents", text_rows)
    assert _run(job, output) == 0
    args = [
        "--tables",
        tmp_path,
        "--output",
        tmp_path / "again",
        "--model",
        output / "model.npz",
    ]
    assert main(["saved_model_scores", *map(str, args)]) == 0
    prediction_col = "lang_pred" if job == "language_predictions" else "predicted"
    fitted_scores, loaded_scores = (
        sorted(
            (row["doc_id"], row["score"], row[prediction_col])
            for row in parquet_rows(run_dir / "result")
        )
        for run_dir in (output, tmp_path / "again")
    )
    assert (
        loaded_scores == fitted_scores
        and len({prediction for *_, prediction in loaded_scores}) > 1
    )


def test_saved_model_scores_requires_model_argument(output, capsys):
    with pytest.raises(SystemExit):
        _run("saved_model_scores", output)
    assert "needs --model" in capsys.readouterr().err


def test_missing_table_name_is_logged(tmp_path, output, caplog):
    assert _run("near_duplicates", output, tmp_path) == 1
    assert "the table documents" in caplog.text
