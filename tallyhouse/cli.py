"""The command line: one sub-command per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.filters import SaleFilter, load_filters
from tallyhouse.plans import (
    audit,
    dashboard,
    exports,
    ingest,
    processed,
    refresh,
    report,
)
from tallyhouse.registry import all_queries
from tallyhouse.session import create_session
from tallyhouse.sources.csv_files import RefusedSourceError, read_source_csv
from tallyhouse.sources.schemas import INVENTORY, SALES, TABLE_SCHEMAS
from tallyhouse.sources.store import Store
from tallyhouse.sources.till_exports import read_lines

MAX_DISPLAY_ROWS = 60


def build_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the three CSV sources and publish the processed store."""
    given = zip(processed.RAW, (args.inventory, args.sales, args.feedback), strict=True)
    names = {table: name for table, name in given if name}
    built = processed.build_from_csv(spark, args.input, args.store, args.as_of, names)
    return processed.control_totals(built)


def refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the next CSV exports into the processed store and show how months are restated."""
    return refresh.refresh_truth(
        Store(spark, args.store),
        read_source_csv(spark, args.inventory, INVENTORY),
        read_source_csv(spark, args.sales, SALES),
        args.as_of,
    )


def audit_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the data-quality audit of the processed store."""
    tables = audit.write_audit(Store(spark, args.store), Store(spark, args.output))
    return tables["quality_comparison"]


def dashboard_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the dashboard's numbers for saved filters, or for the filter given here."""
    filters = (
        _load_saved_filters(spark, args)
        if args.saved_filters
        else {0: _filter_from_args(args)}
    )
    panels = dashboard.refresh_dashboard(spark, args.store, filters, args.output).panels
    return panels.filter("panel = 'executive_kpis'").select(
        "filter_id", "measure", "amount"
    )


def report_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the answers to the five business questions, with the tables behind them."""
    findings = report.write_findings(
        *_load_filtered_truth(spark, args), Store(spark, args.output)
    )
    return findings.orderBy("question")


def summary_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the aggregates-only JSON briefing for saved filters, or for the filter given here."""
    output = Store(spark, args.output)
    if args.saved_filters:
        return report.write_filter_summaries(
            Store(spark, args.store), _load_saved_filters(spark, args), output
        )
    return report.write_summary(*_load_filtered_truth(spark, args), output)


def export_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the seven processed tables as CSV that loads again with all columns and types."""
    outputs = processed.load(Store(spark, args.store))
    exports.export_csv(outputs, args.output)
    return processed.control_totals(exports.load_csv(spark, args.output, outputs.as_of))


def publish_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the seven processed tables as CSV with Spanish headers, for other tools."""
    exports.publish(processed.load(Store(spark, args.store)), args.output)
    return exports.published_records(spark, args.output).groupBy("file_name").count()


def ingest_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of till files into raw sales, and quarantine the bad lines."""
    lines = ingest.ingest_lines(
        read_lines(spark, args.input), Store(spark, args.output)
    )
    return lines.groupBy("line_status").count()


def query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one named query over a folder of raw Parquet tables."""
    query = all_queries()[args.name]
    accepted = inspect.signature(query).parameters
    offered = {"as_of": args.as_of, "output_dir": args.output}
    result = query(
        spark, args.data, **{key: offered[key] for key in offered if key in accepted}
    )
    if args.output and "output_dir" not in accepted:
        return Store(spark, args.output).publish({args.name: result})[args.name]
    return result


def locate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of a store's current tables, and those that are no longer in use."""
    store = Store(spark, args.store)
    for path in sorted(store.current().all_paths()):
        print("current", path)
    for path in store.superseded():
        print("superseded", path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a sub-command, show the start of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        result = args.run(create_session(), args)
    except (FileNotFoundError, RefusedSourceError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _filter_from_args(args: argparse.Namespace) -> SaleFilter:
    return SaleFilter(*args.period, tuple(args.category), tuple(args.warehouse))


def _load_saved_filters(
    spark: SparkSession, args: argparse.Namespace
) -> dict[int, SaleFilter]:
    reader = spark.read.schema(TABLE_SCHEMAS["saved_filters"])
    return load_filters(reader.parquet(args.saved_filters))


def _load_filtered_truth(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, date]:
    truth, as_of = processed.read_truth(Store(spark, args.store).current())
    return truth.filter(_filter_from_args(args).condition()), as_of


def _build_parser() -> argparse.ArgumentParser:
    store, output, as_of, sale_filter = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("--store", required=True, help="folder of the processed store")
    output.add_argument(
        "--output", required=True, help="folder to publish the results in"
    )
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="reporting day (today)",
    )
    sale_filter.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        default=(None, None),
        metavar=("FROM", "TO"),
    )
    sale_filter.add_argument(
        "--category", nargs="+", default=[], help="clean category labels"
    )
    sale_filter.add_argument(
        "--warehouse", nargs="+", default=[], help="clean warehouse codes"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail data quality on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log statistics and written tables"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.removesuffix("_command")
        command = commands.add_parser(name, parents=shared, help=run.__doc__)
        command.set_defaults(run=run)
        return command

    build = add(build_command, store, as_of)
    build.add_argument("--input", required=True, help="folder of the three CSV sources")
    for option, table in zip(
        ("--inventory", "--sales", "--feedback"), processed.RAW, strict=True
    ):
        build.add_argument(option, help=f"name within the input folder ({table}.csv)")

    update = add(refresh_command, store, as_of)
    update.add_argument(
        "--inventory", required=True, help="CSV of recounts and new listings"
    )
    update.add_argument(
        "--sales", required=True, help="CSV of corrected and late sales"
    )

    add(audit_command, store, output)
    for run in (dashboard_command, summary_command):
        add(run, store, output, sale_filter).add_argument(
            "--saved-filters", help="Parquet table of saved filters"
        )
    add(report_command, store, output, sale_filter)
    add(export_command, store, output)
    add(publish_command, store, output)
    add(ingest_command, output).add_argument(
        "--input", required=True, help="folder of till files"
    )
    add(locate_command, store)

    query = add(query_command, as_of)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of raw Parquet tables")
    query.add_argument("--output", help="folder to publish the result in")
    commands.add_parser("list", help="List the named queries.")
    return parser
