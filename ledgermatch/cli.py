"""Command-line interface. Run `python -m ledgermatch`, or pass `__main__.py` to `spark-submit`."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from ledgermatch.operators.fuzzy import DEFAULT_RULE, FuzzyRule
from ledgermatch.operators.preconditions import filter_eligible_payments
from ledgermatch.plans import jobs
from ledgermatch.session import build_session
from ledgermatch.sources.files import write_parquet
from ledgermatch.sources.ledgers import read_ledgers
from ledgermatch.sources.workspace import stage
from ledgermatch.streaming.monitors import DailyTotals


def _print_report(report: dict) -> None:
    print(json.dumps(report, indent=2))


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the two ledgers and publish matches, exceptions and a summary."""
    rule = FuzzyRule(args.max_days, args.prefix_length)
    _print_report(
        jobs.run_job(spark, args.root, args.as_of, rule, input_folder=args.input)
    )
    return 0


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Score the current run against the defect labels. Exits with 1 if it does not pass."""
    report, passed = jobs.verify_job(spark, args.root, label_folder=args.labels)
    _print_report(report)
    return 0 if passed else 1


def _inject(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn a table of clean payments into two damaged ledgers and their labels."""
    payments_df = spark.read.parquet(args.payments)
    if args.skip_unfit:
        payments_df = stage(filter_eligible_payments(payments_df))
    rates = {defect_class: float(rate) for defect_class, rate in args.rate}
    _print_report(jobs.inject_job(payments_df, args.root, args.seed, rates))
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of tables and write its result as Parquet."""
    write_parquet(args.query(spark, args.tables), args.output)
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the files that have arrived, or keep it running at an interval."""
    job = args.job(spark, args.folder, inboxes=dict(args.inbox))
    if args.ledgers:
        if not isinstance(job, DailyTotals):
            raise SystemExit("only monitors.DailyTotals starts from --ledgers")
        job.create(*read_ledgers(spark, args.ledgers))
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    return 0


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _make_function_resolver(package: str) -> Callable[[str], Callable]:
    def resolve(name: str) -> Callable:
        try:
            return resolve_name(f"ledgermatch.{package}.{name}")
        except (AttributeError, ValueError):
            raise argparse.ArgumentTypeError(
                f"ledgermatch.{package} has no {name}"
            ) from None

    return resolve


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermatch")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command("run", _run)
    run.add_argument("root")
    run.add_argument(
        "--input", help="folder of the two ledgers; the root's own by default"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="date to age exceptions to"
    )
    run.add_argument("--max-days", type=int, default=DEFAULT_RULE.max_days)
    run.add_argument("--prefix-length", type=int, default=DEFAULT_RULE.prefix_length)

    verify = add_command("verify", _verify)
    verify.add_argument("root")
    verify.add_argument(
        "--labels", help="folder of the manifest; the root's own by default"
    )

    inject = add_command("inject", _inject)
    inject.add_argument("root")
    inject.add_argument(
        "--payments", required=True, help="Parquet table of clean payments"
    )
    inject.add_argument("--seed", type=int, required=True)
    inject.add_argument(
        "--rate", type=_parse_assignment, action="append", default=[], metavar="CLASS=R"
    )
    inject.add_argument(
        "--skip-unfit",
        action="store_true",
        help="leave out payments whose labels could be untrue",
    )

    query = add_command("query", _query)
    query.add_argument(
        "query",
        type=_make_function_resolver("queries"),
        help="such as reporting.balance_proof",
    )
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument("--output", required=True, help="a path that does not exist yet")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job",
        type=_make_function_resolver("streaming"),
        help="such as alerts.OverdueAlerts",
    )
    stream.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream.add_argument(
        "--inbox",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="SOURCE=FOLDER",
    )
    stream.add_argument(
        "--ledgers", help="folder of the two ledgers that DailyTotals starts from"
    )
    stream.add_argument("--every", help="an interval such as '5 minutes'")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return args.action(SparkSession.getActiveSession() or build_session(), args)
