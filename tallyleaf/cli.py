"""Command-line interface. Run with ``spark-submit`` on a cluster, or as ``python -m tallyleaf``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyleaf import plans, streaming
from tallyleaf.functions.dates import DateRules
from tallyleaf.operators.neighbours import SearchSettings
from tallyleaf.operators.trees.boosting import BoostingSettings
from tallyleaf.plans.ingest import CsvSurvey
from tallyleaf.plans.inputs import Survey
from tallyleaf.plans.preparation import FormSettings, fitted_csv_types
from tallyleaf.plans.score_model import (
    ModelSettings,
    explain_csv_folder,
    fit_model,
    score_forms,
)
from tallyleaf.questionnaire import ORDINAL_COLUMNS
from tallyleaf.runtime import build_session
from tallyleaf.sources.csv_files import read_csv
from tallyleaf.sources.tables import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public batch and streaming jobs with the signature ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}".replace("``", ""))
        return
    logging.basicConfig()
    logging.getLogger("tallyleaf").setLevel(logging.INFO)
    options.action(build_session(), options)


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    dirs = options.input_dir, options.output_dir
    explain_csv_folder(
        spark, *dirs, _build_model_settings(options), multi_line=not options.splittable
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.csv:
        survey = CsvSurvey(spark, options.input_dir, multi_line=not options.splittable)
    else:
        survey = Survey(spark, options.input_dir)
    fit_model(survey, options.model_dir, _build_model_settings(options))


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.csv:
        column_types = fitted_csv_types(spark, options.model_dir)
        forms = read_csv(
            spark, options.forms, column_types, multi_line=not options.splittable
        )
    else:
        forms = spark.read.parquet(options.forms)
    score_forms(forms, options.model_dir, options.output_dir)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        options.data_dir,
        **({"output_dir": options.output_dir} if accepts_output_dir else {}),
    )
    write_table(result, options.output_dir, options.job)


def _build_model_settings(options: argparse.Namespace) -> ModelSettings:
    boosting = BoostingSettings(options.trees, options.max_depth, options.learning_rate)
    search = SearchSettings(probes=options.probes, within=options.within)
    ordinal_cols = [
        name
        for name in (*ORDINAL_COLUMNS, *options.ranked)
        if name not in options.unranked
    ]
    form_settings = FormSettings(
        DateRules(options.date_pattern, options.strict_dates), ordinal_cols
    )
    return ModelSettings(search, boosting, form_settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyleaf")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable | None, help_text: str, *path_args: str
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        if name == "run":
            subparser.add_argument("job", choices=discover_jobs(), metavar="job")
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    explain = add_command(
        "explain", _explain, "CSV files to result.csv", "input_dir", "output_dir"
    )
    fit = add_command("fit", _fit, "fit and store a model", "input_dir", "model_dir")
    score = add_command(
        "score", _score, "explain new forms", "model_dir", "forms", "output_dir"
    )
    add_command(
        "run", _run, "run one job and write its result", "data_dir", "output_dir"
    )
    add_command("jobs", None, "list the jobs")

    defaults = ModelSettings().boosting
    for train_parser in (explain, fit):
        train_parser.add_argument("--trees", type=int, default=defaults.trees)
        train_parser.add_argument("--max-depth", type=int, default=defaults.max_depth)
        train_parser.add_argument(
            "--learning-rate", type=float, default=defaults.learning_rate
        )
        train_parser.add_argument(
            "--probes", type=int, help="search only this many cells, e.g. 12"
        )
        train_parser.add_argument(
            "--within", help="take donors only from equal values of this column"
        )
        train_parser.add_argument(
            "--strict-dates", action="store_true", help="stop at a bad date"
        )
        for flag, help_text in (
            ("--date-pattern", "a further layout of dates, e.g. dd/MM/yyyy"),
            ("--ranked", "a further column to rank by the codebook"),
            ("--unranked", "a ranked column to give indicators instead"),
        ):
            train_parser.add_argument(
                flag, action="append", default=[], help=f"{help_text}; repeatable"
            )
    for input_parser in (explain, fit, score):
        help_text = "no CSV field holds a line break, so tasks can share a large file"
        input_parser.add_argument("--splittable", action="store_true", help=help_text)
    for input_parser in (fit, score):
        input_parser.add_argument(
            "--csv", action="store_true", help="read CSV instead of Parquet"
        )
    return parser
