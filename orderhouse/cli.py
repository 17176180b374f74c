"""Command-line interface for manual and scheduled runs. A rejected load exits with status 1."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderhouse.catalog import QUERIES
from orderhouse.plans import loads
from orderhouse.plans.change_log import load_changes
from orderhouse.plans.database_copy import export_star, import_tables
from orderhouse.plans.database_warehouse import DatabaseWarehouse
from orderhouse.plans.recurring import LoadReport, load_deliveries, load_into_database
from orderhouse.plans.star import refresh_star
from orderhouse.plans.warehouse import Warehouse
from orderhouse.plans.watermarks import ORDERS_JOB, get_watermark, set_watermarks
from orderhouse.quality.rows import RowRules
from orderhouse.quality.rules import Refused
from orderhouse.reports import database as database_reports
from orderhouse.reports import orders as order_reports
from orderhouse.reports import star as star_reports
from orderhouse.schemas import CHANGE_SCHEMA, PRODUCT_IDS
from orderhouse.sources import csv_files, synthetic
from orderhouse.sources.csv_blocks import read_records
from orderhouse.sources.jdbc import Database
from orderhouse.sources.snapshot import STORED_TABLES
from orderhouse.streaming.deliveries import load_delivery_stream, read_deliveries

logger = logging.getLogger(__name__)

_Options = argparse.Namespace
_DATA_PROFILES = {
    "demo": synthetic.DEMO_PROFILE,
    "load-test": synthetic.LOAD_TEST_PROFILE,
}
_FILE_REPORTS = {
    "months": order_reports.monthly_sales,
    "products": order_reports.product_ranking,
    "statuses": order_reports.status_summary,
}
_STAR_REPORTS = {
    "months": lambda w: star_reports.monthly_sales(w.facts.read(), w.dim_date.read()),
    "products": lambda w: star_reports.product_ranking(
        w.facts.read(), w.dim_product.read()
    ),
    "statuses": lambda w: star_reports.status_summary(w.facts.read()),
}
_DATABASE_REPORTS = {
    "months": database_reports.monthly_sales,
    "products": database_reports.product_ranking,
    "statuses": database_reports.status_summary,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Spark is configured as with ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"orderhouse {options.command}")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    try:
        options.run(spark, options)
    except Refused as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _cmd_load(spark: SparkSession, options: _Options) -> None:
    """Incrementally load CSV deliveries, oldest first, and print one JSON line per delivery."""
    reports = load_deliveries(
        _open_warehouse(spark, options),
        options.locations,
        options.job,
        RowRules(options.products),
        rewind_to=options.rewind_to,
        count_affected=options.count,
    )
    _print_run_reports(reports)


def _cmd_load_database(spark: SparkSession, options: _Options) -> None:
    """Like load, but into a relational database. The warehouse stores only quarantined data."""
    reports = load_into_database(
        DatabaseWarehouse(_database_from_env(spark)),
        _open_warehouse(spark, options),
        options.locations,
        options.job,
        RowRules(options.products),
        options.rewind_to,
    )
    _print_run_reports(reports)


def _print_run_reports(reports: Sequence[LoadReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report), default=str))
    if rejected_paths := [
        report.location for report in reports if report.outcome == "refused"
    ]:
        raise Refused(f"Refused deliveries: {', '.join(rejected_paths)}")


def _cmd_load_folder(spark: SparkSession, options: _Options) -> None:
    """Load CSV files of any size and column order, without filtering by date."""
    records = read_records(spark, options.location)
    loads.load_records(
        _open_warehouse(spark, options),
        records,
        options.job,
        RowRules(options.products),
    )


def _cmd_load_changes(spark: SparkSession, options: _Options) -> None:
    """Incrementally load a Parquet change log and print a JSON report of late-arriving changes."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(options.location)
    rules = RowRules(options.products)
    report = load_changes(
        _open_warehouse(spark, options), changes, options.job, options.until, rules
    )
    print(json.dumps(asdict(report), default=str))


def _cmd_stream(spark: SparkSession, options: _Options) -> None:
    """Load the delivery directories added to the landing directory since the last run."""
    stream_df = read_deliveries(spark, options.location)
    rules = RowRules(options.products)
    load_delivery_stream(
        stream_df, _open_warehouse(spark, options), rules, options.every
    ).awaitTermination()


def _replace(spark: SparkSession, options: _Options) -> None:
    """Overwrite staging with rows from CSV files, without validation."""
    loads.replace_staging(_open_warehouse(spark, options), options.location)


def _cmd_refresh(spark: SparkSession, options: _Options) -> None:
    """Refresh the star schema from staging."""
    refresh_star(_open_warehouse(spark, options), options.strict_products)


def _cmd_watermark(spark: SparkSession, options: _Options) -> None:
    """Print a job's watermark, after setting or rewinding it if a date is given."""
    warehouse = _open_warehouse(spark, options)
    if options.set:
        set_watermarks(warehouse, {options.job: options.set})
    print(get_watermark(warehouse, options.job))


def _cmd_compact(spark: SparkSession, options: _Options) -> None:
    """Compact each table's deltas and print the obsolete directories."""
    warehouse = _open_warehouse(spark, options)
    for spec in STORED_TABLES:
        warehouse.table(spec).compact()
    for path in warehouse.obsolete_paths():
        print(path)


def _cmd_export_database(spark: SparkSession, options: _Options) -> None:
    """Sync the star schema to a relational database."""
    export_star(
        _open_warehouse(spark, options), _database_from_env(spark), options.name
    )


def _cmd_import_database(spark: SparkSession, options: _Options) -> None:
    """Replace the warehouse's tables with those in a relational database."""
    import_tables(
        _open_warehouse(spark, options),
        _database_from_env(spark),
        dict(options.table or []),
    )


def _cmd_report(spark: SparkSession, options: _Options) -> None:
    """Report sales from the star schema, including all order statuses."""
    _write_or_show(_STAR_REPORTS[options.by](_open_warehouse(spark, options)), options)


def _cmd_report_database(spark: SparkSession, options: _Options) -> None:
    """Query a relational database containing the star schema for a sales report or watermark."""
    if options.by == "watermark":
        print(DatabaseWarehouse(_database_from_env(spark)).get_watermark(options.job))
    else:
        _write_or_show(
            _DATABASE_REPORTS[options.by](_database_from_env(spark)), options
        )


def _cmd_report_files(spark: SparkSession, options: _Options) -> None:
    """Report directly from unvalidated CSV files. Sales include completed orders only."""
    _write_or_show(
        _FILE_REPORTS[options.by](csv_files.read_orders(spark, options.location)),
        options,
    )


def _cmd_sql(spark: SparkSession, options: _Options) -> None:
    """Run a SQL statement over CSV files, referenced in the statement as {files}."""
    multiline = not options.no_line_breaks
    _write_or_show(
        csv_files.query_files(spark, options.statement, options.location, multiline),
        options,
    )


def _cmd_query(spark: SparkSession, options: _Options) -> None:
    """Run a predefined query over a snapshot."""
    _write_or_show(QUERIES[options.name](spark, options.location), options)


def _cmd_generate(spark: SparkSession, options: _Options) -> None:
    """Write synthetic orders as CSV files to a new directory."""
    profile = _DATA_PROFILES[options.profile]
    orders = synthetic.generate_orders(spark, options.rows, profile, options.seed)
    csv_files.write_csv(orders, options.location)


def _open_warehouse(spark: SparkSession, options: _Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.buckets)


def _database_from_env(spark: SparkSession) -> Database:
    """Create a Database, reading the JDBC URL from the environment as it usually has a password."""
    if "DATABASE_URL" not in os.environ:
        raise SystemExit("Set DATABASE_URL to the database's JDBC address.")
    return Database(spark, os.environ["DATABASE_URL"])


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, options: _Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    warehouse_args, location_args, delivery_args, job_args, rule_args, output_args = (
        parent_parsers
    )
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    warehouse_args.add_argument(
        "--buckets", type=int, help="bucket staging and the facts by order id"
    )
    location_args.add_argument("location", help="the file, folder or glob")
    delivery_args.add_argument(
        "locations", nargs="+", help="one file, folder or glob per delivery"
    )
    delivery_args.add_argument(
        "--rewind-to", type=date.fromisoformat, help="backfill after this date"
    )
    job_args.add_argument(
        "--job", default=ORDERS_JOB, help="whose watermark or cursor to use"
    )
    rule_args.add_argument(
        "--products", nargs="+", default=PRODUCT_IDS, help="the ids to accept"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=100, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="orderhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command(
        "load", _cmd_load, warehouse_args, delivery_args, job_args, rule_args
    )
    load_parser.add_argument(
        "--count", action="store_true", help="count each table's affected rows"
    )
    add_command(
        "load-database",
        _cmd_load_database,
        warehouse_args,
        delivery_args,
        job_args,
        rule_args,
    )
    add_command(
        "load-folder",
        _cmd_load_folder,
        warehouse_args,
        location_args,
        job_args,
        rule_args,
    )
    changes_parser = add_command(
        "load-changes",
        _cmd_load_changes,
        warehouse_args,
        location_args,
        job_args,
        rule_args,
    )
    changes_parser.add_argument(
        "--until", type=_parse_timestamp, help="leave changes after this UTC time"
    )
    stream_parser = add_command(
        "stream", _cmd_stream, warehouse_args, location_args, rule_args
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("replace", _replace, warehouse_args, location_args)
    refresh_parser = add_command("refresh", _cmd_refresh, warehouse_args)
    refresh_parser.add_argument(
        "--strict-products", action="store_true", help="refuse product conflicts"
    )
    watermark_parser = add_command(
        "watermark", _cmd_watermark, warehouse_args, job_args
    )
    watermark_parser.add_argument("--set", type=date.fromisoformat, metavar="DATE")
    add_command("compact", _cmd_compact, warehouse_args)
    export_parser = add_command("export-database", _cmd_export_database, warehouse_args)
    export_parser.add_argument(
        "--name", default="database", help="tells several databases apart"
    )
    import_parser = add_command("import-database", _cmd_import_database, warehouse_args)
    import_parser.add_argument(
        "--table", nargs=2, action="append", metavar=("OURS", "THEIRS")
    )
    add_command("report", _cmd_report, warehouse_args, output_args).add_argument(
        "by", choices=_STAR_REPORTS
    )
    report_db_parser = add_command(
        "report-database", _cmd_report_database, job_args, output_args
    )
    report_db_parser.add_argument("by", choices=[*_DATABASE_REPORTS, "watermark"])
    report_files_parser = add_command(
        "report-files", _cmd_report_files, location_args, output_args
    )
    report_files_parser.add_argument("by", choices=_FILE_REPORTS)
    sql_parser = add_command("sql", _cmd_sql, location_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--no-line-breaks", action="store_true", help="splits files without a copy"
    )
    query_parser = add_command("query", _cmd_query, location_args, output_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    generate_parser = add_command("generate", _cmd_generate, location_args)
    generate_parser.add_argument("--rows", type=int, default=1000)
    generate_parser.add_argument("--profile", choices=_DATA_PROFILES, default="demo")
    generate_parser.add_argument("--seed", type=int, default=42)
    return parser
