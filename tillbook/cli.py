"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tillbook import rules
from tillbook.jobs.basic import run_basic
from tillbook.jobs.dashboard import run_cards
from tillbook.jobs.ingest import ingest_landing, validate_landing
from tillbook.jobs.predict import score_customers, train_models
from tillbook.jobs.profile import run_dump_profile, run_profile
from tillbook.jobs.scored import run_scored
from tillbook.operators.cleaning import clean_lines
from tillbook.plans.catalog import discover_reports
from tillbook.schema import INVOICE_LINES_SCHEMA, DataQualityError, SchemaError
from tillbook.session import get_session
from tillbook.sources.intake import ingest_folder
from tillbook.sources.landing import read_receipts
from tillbook.sources.synthetic import generate_synthetic_lines
from tillbook.sources.tables import write_table
from tillbook.streaming.alerts import ChurnAlerts, QuickCancellations
from tillbook.streaming.customers import CustomerTotals
from tillbook.streaming.feed import read_feed
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.kpis import (
    LabelSales,
    MonthlyCards,
    PeriodKpis,
    RollingTopProducts,
)
from tillbook.streaming.landed_files import LandingUpsert
from tillbook.streaming.lines import FeedLanding, MonthlyLines

FEED_JOBS = {
    "landing": FeedLanding,
    "monthly-lines": MonthlyLines,
    "customers": CustomerTotals,
    "daily-kpis": PeriodKpis,
    "monthly-cards": MonthlyCards,
    "label-sales": LabelSales,
    "top-products": RollingTopProducts,
    "churn-alerts": ChurnAlerts,
    "quick-cancellations": QuickCancellations,
}
RULE_OPTIONS = {
    "shift_months": "calendar months to move the dates ahead by",
    "churn_days": "the recency above which a customer has churned",
    "percentile": "the percentile of spend from which a customer is high-value",
}
SHOWN_ROWS = 60


def _show(rows: DataFrame) -> None:
    rows.show(SHOWN_ROWS, truncate=40)


def _read_history(path: str) -> DataFrame:
    return get_session().read.schema(INVOICE_LINES_SCHEMA).parquet(path)


def _add_rule_options(parser: argparse.ArgumentParser, preset: rules.Preset) -> None:
    parser.set_defaults(preset=preset)
    for name, meaning in RULE_OPTIONS.items():
        default = getattr(preset, name)
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=int, default=default, help=f"{meaning} (default {default})"
        )


def _build_preset(args: Namespace) -> rules.Preset:
    return replace(args.preset, **{name: getattr(args, name) for name in RULE_OPTIONS})


def _csv_options(args: Namespace) -> dict:
    return {"multi_line": args.multi_line, "date_format": args.date_format}


def scored(args: Namespace) -> None:
    """Turn the raw CSV export into the scored customer and line files."""
    options = dict(preset=_build_preset(args), strict=args.strict, **_csv_options(args))
    run_scored(get_session(), args.input, args.output, **options)


def basic(args: Namespace) -> None:
    """Turn a six-column Parquet dump into the basic customer and line files."""
    run_basic(get_session(), args.input, args.output, preset=_build_preset(args))


def profile(args: Namespace) -> None:
    """Print the data-quality report on a raw CSV export."""
    _show(run_profile(get_session(), args.input, **_csv_options(args)).report)


def profile_dump(args: Namespace) -> None:
    """Print the data-quality report on a six-column Parquet dump."""
    _show(run_dump_profile(get_session(), args.input).report)


def cards(args: Namespace) -> None:
    """Write and reconcile both scored files, and print the dashboard's cards."""
    _show(run_cards(get_session(), args.input, args.output, **_csv_options(args)))


def synthesize(args: Namespace) -> None:
    """Write made-up lines to a new folder, as a dump that the basic job can read."""
    generate_synthetic_lines(get_session(), args.rows, args.seed).drop(
        "row_id"
    ).write.parquet(args.output)


def receive(args: Namespace) -> None:
    """Copy the new CSV files of a plain folder into a landing folder."""
    ingest_folder(get_session(), args.input, args.landing)


def validate(args: Namespace) -> None:
    """Check every file in a landing folder and write the validation report."""
    _show(validate_landing(get_session(), args.landing, args.output))


def ingest(args: Namespace) -> None:
    """Load every file in a landing folder into a typed table, with a quarantine."""
    print(
        ingest_landing(get_session(), args.landing, args.output).count(), "lines loaded"
    )


def train(args: Namespace) -> None:
    """Fit, test and save the churn, spend and cluster models on Parquet invoice lines."""
    train_models(clean_lines(_read_history(args.lines)), args.models)


def predict(args: Namespace) -> None:
    """Write every customer's cluster, chance of churning and expected spend from saved models."""
    _show(
        score_customers(
            clean_lines(_read_history(args.lines)), args.models, args.output
        )
    )


def _run_stream(job: StreamingJob, stream: DataFrame, every: str | None) -> None:
    if every:
        job.start(stream, processingTime=every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)
        _show(job.result())


def follow_files(args: Namespace) -> None:
    """Keep a line table current from a landing folder."""
    spark = get_session()
    job = LandingUpsert(spark, args.output, args.landing)
    _run_stream(job, read_receipts(spark, args.landing, stream=True), args.every)


def follow_feed(args: Namespace) -> None:
    """Keep a job's tables current from the feed's inbox."""
    spark = get_session()
    layout = {"buckets": args.buckets} if args.buckets else {}
    job = FEED_JOBS[args.job](spark, args.output, **layout)
    if args.history:
        job.load_history(_read_history(args.history))
    _run_stream(job, read_feed(spark, args.inbox), args.every)


def list_reports(args: Namespace) -> None:
    """List the named reports."""
    for name, entry in discover_reports().items():
        print(f"{name}: {entry.summary}")


def report(args: Namespace) -> None:
    """Run a named report on a data folder and print its first rows."""
    entry = discover_reports()[args.name]
    extras = {"output_dir": args.output} if entry.writes_files else {}
    rows = entry.run(get_session(), args.data, **extras)
    _show(write_table(rows, args.output, args.name) if args.output else rows)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each takes its name and help from its function."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    scoring = command(scored, "input", "output")
    scoring.add_argument(
        "--strict",
        action="store_true",
        help="stop on unreadable values or coinciding score edges",
    )
    for reading in (
        scoring,
        command(profile, "input"),
        command(cards, "input", "output"),
    ):
        reading.add_argument(
            "--no-multi-line",
            dest="multi_line",
            action="store_false",
            help="the input has no quoted line breaks, so that many tasks can share a file",
        )
        reading.add_argument(
            "--date-format",
            help='how the input spells dates, such as "yyyy-MM-dd HH:mm:ss"',
        )
    _add_rule_options(scoring, rules.SCORED)
    _add_rule_options(command(basic, "input", "output"), rules.BASIC)
    command(profile_dump, "input")

    making = command(synthesize, "output")
    making.add_argument("--rows", type=int, default=10_500)
    making.add_argument("--seed", type=int, default=42)

    command(receive, "input", "landing")
    command(validate, "landing", "output")
    command(ingest, "landing", "output")

    command(train, "lines", "models")
    command(predict, "lines", "models", "output")

    feed = command(follow_feed, "inbox", "output")
    feed.add_argument("--job", required=True, choices=FEED_JOBS)
    feed.add_argument(
        "--history", help="Parquet invoice lines to start from, read only once"
    )
    feed.add_argument(
        "--buckets",
        type=int,
        help="parts to store customers in; one per few million is enough",
    )
    for following in (feed, command(follow_files, "landing", "output")):
        following.add_argument(
            "--every",
            help='keep running at an interval such as "1 minute" instead of catching up',
        )

    command(list_reports)
    reporting = command(report)
    reporting.add_argument("name", choices=discover_reports(), metavar="name")
    reporting.add_argument("data")
    reporting.add_argument(
        "--output", help="store the rows and the report's files in this folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the process's exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "history", None) and not hasattr(
        FEED_JOBS[args.job], "load_history"
    ):
        parser.error(f"the job {args.job} does not start from a history")
    if getattr(args, "buckets", None) and FEED_JOBS[args.job] not in (
        CustomerTotals,
        ChurnAlerts,
    ):
        parser.error(f"the job {args.job} keeps no table of customers")
    if not 0 <= getattr(args, "percentile", 0) <= 100:
        parser.error("the percentile must lie between 0 and 100")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(args)
    except (SchemaError, DataQualityError) as problem:
        print(f"tillbook: {problem}", file=sys.stderr)
        return 1
    return 0
