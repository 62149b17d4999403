"""Command-line interface: train from raw loans, score a file, or run any job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskframe.catalog import JOBS, TOPICS
from riskframe.errors import MissingInputError, RiskframeError
from riskframe.models.champion import Champion, TrainingRun
from riskframe.models.classifiers import TRAINERS, Settings
from riskframe.models.registry import Registry
from riskframe.plans.file_scoring import score_file
from riskframe.plans.ingest import read_loan_export
from riskframe.plans.loans import read_loans
from riskframe.plans.stages import STAGES, Stages
from riskframe.session import build_session
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a `RiskframeError`, log the message and return exit code 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(_format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except RiskframeError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace.open(spark, options.output)

    def load_raw_loans() -> DataFrame:
        if options.csv:
            return read_loan_export(workspace, options.csv, options.multi_line)
        if options.tables:
            return read_loans(spark, options.tables)
        raise MissingInputError("the preprocess stage needs --tables or --csv")

    stages = Stages(workspace, load_raw_loans, Settings(**dict(options.set)))
    if options.stage:
        stages.run(options.stage)
    else:
        stages.run_all().show(truncate=False, vertical=True)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.registry:
        scorer = Registry(spark, options.registry).serving_scorer()
    else:
        scorer = Champion.load(Workspace.open(spark, options.trained))
    read_options = {
        "multi_line": options.multi_line,
        "missing_marks": options.missing_marks,
    }
    score_file(
        spark, options.input, options.output, scorer, options.run_date, **read_options
    )
    log.info("the scored applications are in %s", options.output)


def _use_model(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace.open(spark, options.trained)
    run = (
        TrainingRun(workspace, options.run)
        if options.run
        else TrainingRun.current(workspace)
    )
    run.make_champion(options.name)
    log.info("%s of run %d is now the champion", options.name, run.number)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = {
        "output": options.output,
        "settings": Settings(**dict(options.set)),
        "run_date": options.run_date,
        "to_run": options.to_run,
        "trained": options.trained,
        "model_name": options.model,
    }
    accepted_params = inspect.signature(job).parameters.keys() & job_kwargs.keys()
    result = job(
        spark, options.tables, **{name: job_kwargs[name] for name in accepted_params}
    )
    if options.output:
        result = Workspace.open(spark, options.output).save(
            f"results/{options.name}", result
        )
    result.show(truncate=40)


def _format_job_list() -> str:
    lines = []
    for topic, jobs in TOPICS.items():
        lines += [
            f"\n{topic}",
            *(f"  {j.__name__:28} {j.__doc__.splitlines()[0]}" for j in jobs),
        ]
    return "\n".join(lines).strip()


def _setting(text: str) -> tuple[str, int | float]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Settings)]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(f"the settings are {', '.join(valid_names)}")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    train_args, score_args, csv_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    train_args.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a model setting, such as forest_trees=50",
    )
    score_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="when an application without an issue date counts as issued (default: today)",
    )
    csv_args.add_argument(
        "--single-line",
        dest="multi_line",
        action="store_false",
        help="no CSV field holds a line break, so a quote that stays open spoils only its line",
    )

    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", parents=[train_args, csv_args], help="from raw loans to reports"
    )
    source = run.add_mutually_exclusive_group()
    source.add_argument("--tables", help="a folder with the table loans")
    source.add_argument(
        "--csv", help="a loan export: a CSV file, a folder or a pattern"
    )
    run.add_argument("--output", required=True, help="the folder that the stages share")
    run.add_argument("--stage", choices=STAGES, help="run only this stage")
    run.set_defaults(action=_run)

    score = commands.add_parser(
        "score", parents=[score_args, csv_args], help="score CSV applications"
    )
    score.add_argument("input", help="a CSV file with a header, a folder or a pattern")
    score.add_argument(
        "output", help="the folder for the scored and the quarantined rows"
    )
    model = score.add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--trained", help="score with the champion in this output folder of `run`"
    )
    model.add_argument(
        "--registry", help="score with the scorecard in service in this registry"
    )
    score.add_argument(
        "--no-missing-marks",
        dest="missing_marks",
        action="store_false",
        help="texts such as NA and n/a mean themselves; only an empty unquoted field is a gap",
    )
    score.set_defaults(action=_score)

    use_model = commands.add_parser(
        "use-model", help="make another saved candidate the champion"
    )
    use_model.add_argument("name", choices=TRAINERS)
    use_model.add_argument("--trained", required=True, help="an output folder of `run`")
    use_model.add_argument(
        "--run", type=int, help="take it from this earlier training run"
    )
    use_model.set_defaults(action=_use_model)

    job = commands.add_parser(
        "job", parents=[train_args, score_args], help="run one job"
    )
    job.add_argument("name", choices=JOBS, metavar="NAME", help="as listed by `jobs`")
    job.add_argument("--tables", required=True, help="the folder of input tables")
    job.add_argument(
        "--output", help="the folder for the job's stored outputs and its result"
    )
    job.add_argument(
        "--to-run", type=int, help="the run that rollback_model puts in service"
    )
    job.add_argument(
        "--trained", help="an output folder of `run`, whose held-out scores to check"
    )
    job.add_argument(
        "--model", choices=TRAINERS, help="serve this model instead of the champion"
    )
    job.set_defaults(action=_job)

    commands.add_parser("jobs", help="list the jobs")
    return parser
