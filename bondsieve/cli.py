"""Clean bond trade reports into transaction and bond-day tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from bondsieve import schemas
from bondsieve.analytics.quality import audit_deliveries
from bondsieve.operators.prices import DEFAULT_CUTOFF
from bondsieve.plans import (
    academic,
    curves,
    enhanced,
    export,
    incremental,
    loading,
    release,
)
from bondsieve.plans.pricing import PriceOptions
from bondsieve.queries.catalog import QUERIES
from bondsieve.session import build_session
from bondsieve.sources.delimited import read_unparsed
from bondsieve.sources.delivery import (
    DEFAULT_MAX_YEAR,
    all_loaders,
    list_files,
    require_readable,
)
from bondsieve.sources.tables import SchemaError, create_file_stream_reader, read_table
from bondsieve.storage.live import LiveTables
from bondsieve.storage.stages import JobResult, JobReport, write_csv
from bondsieve.streaming import alerts, ingest, monitoring, trades

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming jobs that read a Parquet directory: job name -> (start function, input schema).
PARQUET_STREAMS = {
    "standing-trades": (trades.start_standing_trades, schemas.ACADEMIC_POST),
    "unconfirmed-reports": (alerts.start_unconfirmed_reports, schemas.ACADEMIC_POST),
    "daily-prices": (trades.start_daily_prices, schemas.ENHANCED_REPORTS),
    "hourly-counts": (monitoring.start_hourly_counts, schemas.ENHANCED_REPORTS),
    "price-spikes": (alerts.start_price_spikes, schemas.ENHANCED_TRADES),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bondsieve").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (SchemaError, FileExistsError) as error:
        parser.error(str(error))


def run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit a delivery before loading: print loader, line counts and missing columns per file."""
    loaders = all_loaders(args.max_year)
    require_readable(spark, args.delivery, *loaders)
    audit = audit_deliveries(*read_unparsed(list_files(spark, args.delivery)), loaders)
    for row in audit.orderBy("folder", "file_name").toLocalIterator():
        print(json.dumps(row.asDict()))


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: run only the load step, writing CSV extracts and yearly bond names."""
    _print_result(
        export.export_delivery(spark, args.delivery, args.output, args.max_year)
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: reload the extracts and bond names for years whose source files changed."""
    _print_result(
        loading.refresh_delivery(
            spark, args.delivery, args.output, args.max_year, args.label
        )
    )


def run_academic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: build the eight daily samples from the pre and post extracts."""
    inputs = args.pre, args.post, args.holidays
    _print_result(
        academic.build_daily_samples(
            spark, *inputs, args.output, _build_price_options(args)
        )
    )


def run_academic_trades(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: build transactions and deduplicated trades from the pre and post extracts."""
    _print_result(
        academic.build_deduped_trades(spark, args.pre, args.post, args.output)
    )


def run_academic_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: build the eight daily samples from a saved transaction table."""
    inputs = args.transactions, args.holidays
    _print_result(
        academic.build_from_transactions(
            spark, *inputs, args.output, _build_price_options(args)
        )
    )


def run_academic_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Academic feed: build extracts, bond names and the daily samples from delivered text files."""
    inputs = args.delivery, args.holidays
    _print_result(
        academic.build_from_delivery(
            spark, *inputs, args.output, args.max_year, _build_price_options(args)
        )
    )


def run_enhanced(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enhanced feed: build daily prices from a delivery, a report table or saved transactions."""
    common_args = args.holidays, args.output, _build_price_options(args)
    if args.delivery:
        _print_result(
            enhanced.build_from_delivery(
                spark, args.delivery, *common_args, args.clock_times
            )
        )
    elif args.reports:
        _print_result(
            enhanced.build_daily_prices(
                spark, args.reports, *common_args, args.clock_times
            )
        )
    else:
        _print_result(
            enhanced.build_from_transactions(spark, args.transactions, *common_args)
        )


def run_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Both feeds: publish the daily tables and the distinct trades as one CSV file each."""
    inputs = release.Inputs(args.pre, args.post, args.reports, args.holidays)
    _print_result(
        release.publish_release(
            spark, inputs, args.output, _build_price_options(args), args.filed_before
        )
    )


def run_curves(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a yield curve per month and credit grade from saved daily prices and bond names."""
    _print_result(curves.build_yield_curves(spark, args.daily, args.names, args.output))


def run_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enhanced feed: merge one numbered delivery of reports into the stored daily prices."""
    reports = read_table(spark, args.reports, schemas.ENHANCED_REPORTS)
    holidays = read_table(spark, args.holidays, schemas.HOLIDAYS)
    tables = incremental.apply_delivery(
        args.store, args.number, reports, holidays, args.cutoff
    )
    print(json.dumps({"applied": tables.applied}))


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that watches a directory and updates its stored tables."""
    if args.job == "file-ingest":
        query = ingest.start_file_ingest(spark, args.input, args.store, args.every)
    else:
        start_query, schema = PARQUET_STREAMS[args.job]
        stream = (
            create_file_stream_reader(spark)
            .schema(schemas.to_ddl(schema))
            .parquet(args.input)
        )
        query = start_query(stream, args.store, args.every)
    query.awaitTermination()


def run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the current snapshot of a table maintained by `upsert` or `stream` to CSV."""
    write_csv(LiveTables(spark, args.store).read(args.table), args.output)


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the tables of an idle store and print the directories that are safe to delete."""
    tables = LiveTables(spark, args.store)
    tables.compact()
    print(*tables.unused_folders(), sep="\n")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of standard tables; show the result or save as Parquet."""
    result = QUERIES[args.query](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bondsieve", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, metavar="PATH")
        return command

    _add_max_year(add_command("audit", run_audit, "delivery"))
    _add_max_year(add_command("load", run_load, "delivery", "output"))
    _add_price_options(
        add_command("academic", run_academic, "pre", "post", "holidays", "output")
    )
    add_command("academic-trades", run_academic_trades, "pre", "post", "output")

    command = add_command("refresh", run_refresh, "delivery", "output")
    command.add_argument(
        "--label", default="", help="kept with each year that this run loads"
    )
    _add_max_year(command)

    command = add_command(
        "academic-prices", run_academic_prices, "transactions", "holidays", "output"
    )
    _add_price_options(command)

    command = add_command(
        "academic-files", run_academic_files, "delivery", "holidays", "output"
    )
    _add_max_year(command)
    _add_price_options(command)

    command = add_command("enhanced", run_enhanced, "holidays", "output")
    sources = command.add_mutually_exclusive_group(required=True)
    for source in ("delivery", "reports", "transactions"):
        sources.add_argument(f"--{source}", metavar="PATH")
    command.add_argument(
        "--clock-times", action="store_true", help="CSV times may be HH:MM:SS"
    )
    _add_price_options(command)

    command = add_command(
        "release", run_release, "pre", "post", "reports", "holidays", "output"
    )
    command.add_argument(
        "--filed-before", type=int, metavar="YYYYMMDD", help="skip later reports"
    )
    _add_price_options(command)

    add_command("curves", run_curves, "daily", "names", "output")

    command = add_command("upsert", run_upsert, "reports", "holidays", "store")
    command.add_argument(
        "--number", type=int, required=True, help="the delivery's number"
    )
    _add_cutoff(command)

    command = add_command("stream", run_stream, "input", "store")
    command.add_argument("job", choices=["file-ingest", *PARQUET_STREAMS])
    command.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    add_command("export", run_export, "store", "output").add_argument("table")
    add_command("compact", run_compact, "store")

    command = add_command("query", run_query, "data")
    command.add_argument("query", choices=list(QUERIES), metavar="QUERY")
    command.add_argument("--output", metavar="PATH")
    return parser


def _add_max_year(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--max-year", type=int, default=DEFAULT_MAX_YEAR, help="last folder read"
    )


def _add_cutoff(command: argparse.ArgumentParser) -> None:
    def cutoff(text: str) -> float:
        return PriceOptions(float(text)).cutoff

    command.add_argument(
        "--cutoff",
        type=cutoff,
        default=DEFAULT_CUTOFF,
        help="largest accepted price deviation",
    )


def _add_price_options(command: argparse.ArgumentParser) -> None:
    _add_cutoff(command)
    command.add_argument("--drop-agency-without-commission", action="store_true")
    command.add_argument("--drop-unusual-settlement", action="store_true")


def _build_price_options(args: argparse.Namespace) -> PriceOptions:
    return PriceOptions(
        args.cutoff, args.drop_agency_without_commission, args.drop_unusual_settlement
    )


def _print_result(result: JobResult | JobReport) -> None:
    report = result.report if isinstance(result, JobResult) else result
    print(json.dumps(asdict(report), indent=2))
