"""Command-line interface: ``python -m tallymill COMMAND``."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.monthly import monthly_revenue_report
from tallymill.analytics.profiles import estimate_distinct_by_period
from tallymill.errors import TallymillError
from tallymill.jobs import clean, dashboard, end_to_end, load, load_series, messy_sample
from tallymill.jobs.import_sheets import import_workbooks
from tallymill.jobs.salvage import salvage_sales
from tallymill.jobs.sql_files import TABLE_NAME, run_sql_file
from tallymill.jobs.tables import sales_table, transaction_table
from tallymill.operators.sales_cleaning import DEFAULT_RULES, CleaningRules
from tallymill.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED
from tallymill.session import build_session
from tallymill.sources.binary_files import require_path
from tallymill.sources.csv_files import write_csv
from tallymill.sources.database import ADDRESS_VARIABLE, DatabaseTable
from tallymill.sources.stored_table import StoredTable, publish
from tallymill.workspace import temporary_tables

_MAX_DISPLAY_ROWS = 1_000

# Exceeds the total number of month, quarter and year periods across all four-digit years.
_MAX_REPORT_ROWS = 200_000

log = logging.getLogger("tallymill")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on failure or a rejected load, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        with temporary_tables():
            rejection_reason = options.run(build_session(), options)
    except TallymillError as error:
        log.error("%s", error)
        return 1
    return 1 if rejection_reason else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_specs = {
        "input": {"required": True, "help": "the file or folder to read"},
        "output": {"required": True, "help": "the folder to write"},
        "table": {"required": True, "help": "the folder of the stored table"},
        "replace": {
            "action": "store_true",
            "help": "replace all rows instead of upserting",
        },
        "rules": {
            "type": _load_rules_file,
            "default": DEFAULT_RULES,
            "help": "cleaning rules as JSON",
        },
        "size": {
            "type": int,
            "default": DEFAULT_SAMPLE_SIZE,
            "help": "how many rows to draw",
        },
        "seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "the same seed draws the same rows",
        },
        "name": {
            "type": _resolve_plan,
            "required": True,
            "help": "such as revenue.revenue_trend",
        },
        "freeform-dates": {
            "action": "store_true",
            "help": "also read freely written dates",
        },
        "report": {"help": "a folder to which the whole report is written as CSV"},
        "file": {"required": True, "help": "the file of SQL statements"},
        "view": {
            "default": TABLE_NAME,
            "help": "the name by which the statements know the table",
        },
        "headings": {
            "nargs": "+",
            "default": (),
            "help": "the columns wanted; default all cells",
        },
        "cleaned": {
            "required": True,
            "help": "the folder that the clean command wrote",
        },
        "labels": {
            "required": True,
            "help": "the Parquet table of hand-labelled spellings",
        },
    }

    def add_command(
        name: str, handler: Callable, *options: str, with_target: bool = False
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **option_specs[option])
        if with_target:
            target = subparser.add_mutually_exclusive_group()
            target.add_argument("--table", help=option_specs["table"]["help"])
            target.add_argument(
                "--db-url", help=f"a database instead; default ${ADDRESS_VARIABLE}"
            )

    add_command("clean", _clean, "input", "output", "rules", "freeform-dates")
    add_command(
        "clean-files", _clean_files, "input", "output", "rules", "freeform-dates"
    )
    add_command("clean-transactions", _clean_transactions, "input", "output")
    add_command("import", _import, "input", "output", "headings")
    add_command("quarantine", _quarantine, "input", "output", "rules")
    add_command("salvage", _salvage, "input", "cleaned", "labels", "output", "rules")
    add_command("load", _load, "input", "replace", "freeform-dates", with_target=True)
    add_command("report", _report, "report", with_target=True)
    add_command("sql", _sql, "table", "file", "output", "view")
    add_command(
        "run",
        _run,
        "input",
        "output",
        "rules",
        "freeform-dates",
        "report",
        with_target=True,
    )
    add_command("run-transactions", _run_transactions, "input", "table", "report")
    add_command("run-workbooks", _run_workbooks, "input", "table", "report")
    add_command("replay", _replay, "input", "table")
    add_command("backfill", _backfill, "input", "table", "rules")
    add_command("dashboard", _dashboard, "output", with_target=True)
    add_command("sketch", _sketch, "input", "output", "report")
    add_command("unused", _unused, "table")
    add_command("make-messy", _make_messy, "input", "output", "size", "seed")
    add_command("plan", _plan, "name", "input", "output")
    add_command("show", _show_table, "table")
    return parser


def _load_rules_file(path: str) -> CleaningRules:
    try:
        return CleaningRules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name("tallymill.plans." + name.replace(".", ":"))
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"tallymill.plans has no {name}") from error


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a CSV or Excel sales export and write it as sorted CSV."""
    clean.clean_sales_export(
        spark, options.input, options.output, _resolve_rules(options)
    )


def _clean_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean each CSV file in a folder independently and list the rejected files."""
    _show_rows(
        clean.clean_sales_files(
            spark, options.input, options.output, _resolve_rules(options)
        ).refused
    )


def _clean_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a transaction CSV into a typed table."""
    clean.clean_transaction_feed(spark, options.input, options.output)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert Excel workbooks with arbitrary columns to CSV and list the rejected files."""
    _show_rows(
        import_workbooks(spark, options.input, options.output, options.headings).refused
    )


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the rows that cleaning drops from a raw sales Parquet table, with reasons."""
    clean.quarantine_rejected_rows(
        _read_parquet(spark, options.input), options.output, options.rules
    )


def _salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair quarantined rows for missing orders and write them as a load file."""
    labels_df = _read_parquet(spark, options.labels)
    salvage_sales(
        spark, options.input, options.cleaned, labels_df, options.output, options.rules
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> str | None:
    """Atomically load a sales CSV into the sales table."""
    target = _get_sales_target(spark, options)
    outcome = load.load_sales(
        spark, options.input, target, options.replace, options.freeform_dates
    )
    return outcome.refusal


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the monthly revenue report for the sales table."""
    _output_report(
        monthly_revenue_report(_read_existing_sales(spark, options)), options
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL file against a stored table and write each query's result as CSV."""
    run_sql_file(
        StoredTable.open(spark, options.table),
        options.file,
        options.output,
        options.view,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> str | None:
    """Clean a sales export, load it and show the report."""
    target = _get_sales_target(spark, options)
    result = end_to_end.run_sales(
        spark, options.input, options.output, target, _resolve_rules(options)
    )
    _output_report(result.report, options)
    return result.load.refusal


def _run_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a transaction CSV, load it and show the report."""
    table = transaction_table(spark, options.table)
    _output_report(end_to_end.run_transactions(spark, options.input, table), options)


def _run_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of workbooks, then show the rejected files and the report."""
    result = end_to_end.run_workbooks(
        spark, options.input, transaction_table(spark, options.table)
    )
    _show_rows(result.refused)
    _output_report(result.report, options)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply pending correction batches from a Parquet table."""
    table = sales_table(spark, options.table)
    load_series.replay_corrections(_read_parquet(spark, options.input), table)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean and load pending daily exports from a Parquet table."""
    table = sales_table(spark, options.table)
    load_series.backfill_exports(
        _read_parquet(spark, options.input), table, options.rules
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dashboard summary table."""
    dashboard.refresh_dashboard(_read_existing_sales(spark, options), options.output)


def _sketch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store monthly sketches of a Parquet transaction feed and show estimated distinct counts."""
    sketches_df = dashboard.refresh_sketches(
        _read_parquet(spark, options.input), options.output
    )
    _output_report(
        estimate_distinct_by_period(sketches_df).orderBy("grain", "period_start"),
        options,
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a stored table no longer needs."""
    print(*StoredTable.open(spark, options.table).unused_folders(), sep="\n")


def _make_messy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sample rows from workbooks and write them as CSV with injected data quality errors."""
    messy_sample.make_messy_sample(
        spark, options.input, options.output, options.size, options.seed
    )


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report from tallymill.plans on a folder of input tables and store the result."""
    publish(options.name(spark, options.input), options.output)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a stored table."""
    _show_rows(StoredTable.open(spark, options.table).read())


def _get_sales_target(
    spark: SparkSession, options: argparse.Namespace
) -> load.SalesTarget:
    if options.table:
        return sales_table(spark, options.table)
    return DatabaseTable(spark, options.db_url)


def _read_existing_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.table:
        return StoredTable.open(spark, options.table).read()
    return DatabaseTable(spark, options.db_url).read()


def _resolve_rules(options: argparse.Namespace) -> CleaningRules:
    return (
        replace(options.rules, freeform_dates=True)
        if options.freeform_dates
        else options.rules
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.parquet(path)


def _output_report(report_df: DataFrame, options: argparse.Namespace) -> None:
    """Write or print the full report. It has one row per period, so it is always small."""
    if options.report:
        write_csv(report_df, options.report)
    else:
        report_df.show(_MAX_REPORT_ROWS, truncate=False)


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
