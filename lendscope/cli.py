"""Command-line interface. See ``lendscope --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendscope.catalog import REPORT_MODULES, get_all_reports, get_module_reports
from lendscope.jobs.analysis import analyse_files, explore_files, train_from_files
from lendscope.jobs.intake import load_files, load_inferring_types
from lendscope.jobs.refresh import load_promoted_terms, refresh_model
from lendscope.jobs.scoring import score_applications, score_with_stored_models
from lendscope.models.settings import FitSettings, MissingLabel, ConvergenceError
from lendscope.session import build_session
from lendscope.sources.loan_files import watch_lines
from lendscope.sources.outputs import publish_table
from lendscope.sources.tables import read_table, read_tables
from lendscope.streaming.intake import FileLoader


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load loan files into a typed table, and count the quarantined lines by reason."""
    load = load_inferring_types if args.infer_types else load_files
    return (
        load(spark, args.data, args.output)
        .quarantined.groupBy("reason", "bad_field")
        .count()
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the exploration report on loan files."""
    return explore_files(spark, args.data, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the default model on loan files and save it."""
    scored_df = train_from_files(spark, args.data, args.model, args.settings)
    return scored_df.select(
        "label", "age", "credit_income_percent", "probability", "prediction"
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Explore loan files, fit the default model and give its confusion matrix."""
    return analyse_files(spark, args.data, args.output, args.settings)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the latest version of every application with a saved model."""
    return score_applications(
        read_table(spark, args.tables, "application_feed"), args.model, args.output
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new outcomes, retrain, promote the best model and score the applications with it."""
    table_names = ("loan_history", "application_feed", "loan_outcomes", "model_terms")
    history, messages, outcomes, terms = read_tables(spark, args.tables, *table_names)
    comparison = refresh_model(history, messages, outcomes, terms, args.output)
    score_with_stored_models(
        messages, load_promoted_terms(spark, args.output), f"{args.output}/scores"
    )
    return comparison


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the loan files that have arrived since the last run."""
    loader = FileLoader(spark, args.output)
    loader.start(watch_lines(spark, args.data), every=args.every).awaitTermination()
    return loader.result()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the reports that 'list' names."""
    report = get_all_reports()[args.name]
    if not args.output:
        return report(spark, args.tables)
    output_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(report).parameters
        else {}
    )
    return publish_table(
        report(spark, args.tables, **output_kwargs), f"{args.output}/result"
    )


_FOLDERS = {
    "data": "folder of headerless loan CSV files",
    "tables": "folder of the lender's Parquet tables",
    "model": "model folder",
    "output": "folder to publish into",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendscope", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made reports.")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDERS[folder])
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, "data", "output").add_argument(
        "--infer-types", action="store_true", help="guess the types"
    )
    add_command("explore", _explore, "data", "output")
    for subparser in (
        add_command("train", _train, "data", "model"),
        add_command("analyse", _analyse, "data", "output"),
    ):
        subparser.add_argument("--penalty", type=float, default=FitSettings.penalty)
        subparser.add_argument("--l1-share", type=float, default=FitSettings.l1_share)
        subparser.add_argument(
            "--max-iterations", type=int, default=FitSettings.max_iterations
        )
    add_command("score", _score, "tables", "model", "output")
    add_command("refresh", _refresh, "tables", "output")
    add_command("watch", _watch, "data", "output").add_argument(
        "--every", help='keep watching, e.g. "1 minute"'
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=get_all_reports(), metavar="name")
    report_parser.add_argument("tables", help=_FOLDERS["tables"])
    report_parser.add_argument(
        "--output", help="folder for the result and for whatever the report writes"
    )
    return parser


def _format_report_list() -> str:
    lines = []
    for module in REPORT_MODULES:
        lines.append(module.__doc__.splitlines()[0])
        lines += [
            f"  {name:31}{report.__doc__.splitlines()[0]}"
            for name, report in get_module_reports(module).items()
        ]
    return "\n".join(lines)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "penalty" in args:
        try:
            args.settings = FitSettings(
                args.penalty, args.l1_share, args.max_iterations
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _parse_args(argv)
    if args.command == "list":
        print(_format_report_list())
        return
    try:
        args.run(build_session(args.master), args).show(args.rows, truncate=60)
    except (
        MissingLabel,
        ConvergenceError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        raise SystemExit(f"lendscope: {error}") from error
