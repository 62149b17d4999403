"""Run one corpus job on a directory of tables and save the result."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import OutputTakenError, RiskframeError
from riskframe.llm import jobs
from riskframe.session import build_session
from riskframe.sources import files
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)

JOBS = {
    job.__name__: job
    for job in (
        jobs.rule_verdicts,
        jobs.rule_contributions,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.benchmark_contamination,
        jobs.language_predictions,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.saved_model_scores,
        jobs.source_mix,
        jobs.corpus_shards,
        jobs.chat_windows,
    )
}

# Artifact names for jobs that write files in addition to their result table.
_JOB_ARTIFACTS = {
    "rule_verdicts": "ledger",
    "rule_contributions": "ledger",
    "language_predictions": "model.npz",
    "quality_scores": "model.npz",
    "toxicity_scores": "model.npz",
    "corpus_shards": "shards",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a `RiskframeError`, log the message and return exit code 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (JOBS[options.job] is jobs.saved_model_scores) != bool(options.model):
        parser.error("saved_model_scores needs --model, and no other job takes it")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(options.master)
    try:
        result = run_job(
            spark, options.job, options.tables, options.output, options.model
        )
    except RiskframeError as error:
        log.error("%s", error)
        return 1
    result.show(truncate=40)
    return 0


def run_job(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    output: str,
    model_path: str | None = None,
) -> DataFrame:
    """Run the job, save its table as `result` in a new or empty directory, and read it back."""
    if files.list_folder(spark, output):
        raise OutputTakenError(f"{output} is not empty; name another output")
    workspace = Workspace.open(spark, output)
    paths = {"model": model_path} if model_path else {}
    if name in _JOB_ARTIFACTS:
        paths["output"] = workspace.path(_JOB_ARTIFACTS[name])
    return workspace.save("result", JOBS[name](spark, tables_dir, **paths))


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name:25} {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m riskframe.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new or empty folder")
    parser.add_argument(
        "--model", help="the model.npz in the output of a classifier's job"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    return parser
