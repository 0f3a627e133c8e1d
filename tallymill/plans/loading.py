"""Plans that load staged sales, corrections and exports into a copy of ``sales_data``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.analytics import table_audits
from tallymill.errors import DuplicateKeyError
from tallymill.functions.money import to_money
from tallymill.functions.numbers import parse_strict_number
from tallymill.jobs import load, load_series
from tallymill.jobs.end_to_end import run_sales
from tallymill.jobs.monthly_totals import restate_monthly_totals
from tallymill.jobs.sql_files import MONTHLY_REPORT_FILE, run_sql_file
from tallymill.jobs.tables import sales_table
from tallymill.operators import conform, dates, dedup
from tallymill.operators.rows import with_pushdown_barrier
from tallymill.operators.sales_cleaning import CleaningRules
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.database import DatabaseTable, embedded_database
from tallymill.sources.parquet import read_raw_table, read_table
from tallymill.sources.stored_table import StoredTable
from tallymill.workspace import materialize, create_temp_dir

log = logging.getLogger(__name__)


def copy_sales_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a temporary sales table populated from ``sales_data``."""
    table = sales_table(spark, str(create_temp_dir(spark, "sales")))
    table.replace(read_table(spark, data_dir, "sales_data"))
    return table


def parse_date_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged row's order date as a day-first timestamp."""
    staged_df = read_raw_table(spark, data_dir, "staged_sales")
    parsed_df = dates.parse_date_dayfirst(staged_df, "order_date", "parsed_at")
    return parsed_df.select("row_id", "parsed_at")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse staged quantity, price and total, and add both amounts rounded to cents."""
    numeric_columns = [
        parse_strict_number(name).alias(f"{name}_number")
        for name in ("quantity", "price", "total")
    ]
    money_columns = {
        f"{name}_money": to_money(f"{name}_number") for name in ("price", "total")
    }
    staged_df = read_raw_table(spark, data_dir, "staged_sales")
    return staged_df.select("row_id", *numeric_columns).withColumns(money_columns)


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with fractional-cent amounts, before and after rounding."""
    was_rounded = (
        "price_number != double(price_money) OR total_number != double(total_money)"
    )
    amounts_df = coerce_numeric(spark, data_dir).drop("quantity_number")
    return with_pushdown_barrier(amounts_df, amounts_df.columns).filter(was_rounded)


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's status, with typed values if it conforms to the table schema."""
    return conform.conform_to_table(read_raw_table(spark, data_dir, "staged_sales"))


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows in which every field parses, before casting to the table schema."""
    return conform.filter_valid_rows(read_raw_table(spark, data_dir, "staged_sales"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each correction batch can be loaded, with row and violation counts."""
    validated_df = conform.validate_load_rows(
        read_raw_table(spark, data_dir, "sales_corrections")
    )
    return conform.check_constraints(validated_df, ["batch_id"])


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each staged row would insert or update, without loading it."""
    staged_df = read_raw_table(spark, data_dir, "staged_sales")
    return table_audits.compute_upsert_changes(
        staged_df, read_table(spark, data_dir, "sales_data")
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales data with loadable staged rows upserted, without writing to the table.

    A duplicate order ID rejects the whole batch, and the sales data is returned unchanged.
    """
    validated_df = conform.validate_load_rows(
        read_raw_table(spark, data_dir, "staged_sales")
    )
    batch_df = materialize(
        conform.filter_loadable_rows(validated_df).select(*SALES_COLUMNS), "batch"
    )
    sales_df = read_table(spark, data_dir, "sales_data")
    try:
        return dedup.upsert_by_key(sales_df, batch_df, ["order_id"])
    except DuplicateKeyError as exc:
        log.warning("refused: %s", exc)
        return sales_df


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically upsert the staged sales and return the resulting table."""
    return _load_and_read_sales(
        spark, data_dir, copy_sales_table(spark, data_dir), replace=False
    )


def load_sales_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with staged sales and return it; a rejected load leaves it unchanged."""
    return _load_and_read_sales(
        spark, data_dir, copy_sales_table(spark, data_dir), replace=True
    )


def load_sales_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_sales`, but using an embedded database, which requires a local session."""
    table = DatabaseTable(spark, embedded_database(spark))
    table.create()
    table.append(read_table(spark, data_dir, "sales_data"))
    return _load_and_read_sales(spark, data_dir, table, replace=False)


def sales_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw export, then return the monthly revenue report."""
    raw_df = read_raw_table(spark, data_dir, "raw_sales")
    cleaned_path = f"{create_temp_dir(spark, 'cleaned')}/sales"
    return run_sales(
        spark, raw_df, cleaned_path, copy_sales_table(spark, data_dir)
    ).report


def freeform_sales_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load orders with free-form dates, then return the sales table."""
    freeform_df = read_raw_table(spark, data_dir, "freeform_sales")
    table = copy_sales_table(spark, data_dir)
    cleaned_path = f"{create_temp_dir(spark, 'cleaned')}/sales"
    run_sales(
        spark, freeform_df, cleaned_path, table, CleaningRules(freeform_dates=True)
    )
    return table.read().select(*SALES_COLUMNS)


def sql_on_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly report SQL file before and after upserting the staged sales."""
    table = copy_sales_table(spark, data_dir)
    results_dir = create_temp_dir(spark, "results")

    def run_report(stage: str) -> DataFrame:
        (report_df,) = run_sql_file(
            table, MONTHLY_REPORT_FILE, f"{results_dir}/{stage}"
        )
        return report_df.select(lit(stage).alias("stage"), "*")

    before_df = run_report("before")
    load.load_sales(spark, read_raw_table(spark, data_dir, "staged_sales"), table)
    return before_df.union(run_report("after"))


def replay_correction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all accepted correction batches and return each order with its last batch ID."""
    table = copy_sales_table(spark, data_dir)
    load_series.replay_corrections(
        read_raw_table(spark, data_dir, "sales_corrections"), table
    )
    return table.read().select(*SALES_COLUMNS, "last_batch_id")


def backfill_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new sales table as if each daily export had been cleaned and loaded in order."""
    table = sales_table(spark, str(create_temp_dir(spark, "sales")))
    load_series.backfill_exports(read_raw_table(spark, data_dir, "raw_sales"), table)
    return table.read().select(*SALES_COLUMNS, "export_id")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected order with its effective batch range (SCD Type 2)."""
    corrections_df = conform.get_accepted_corrections(
        read_raw_table(spark, data_dir, "sales_corrections")
    )
    return table_audits.order_version_history(
        corrections_df, read_table(spark, data_dir, "sales_data")
    )


def incremental_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each correction batch restates monthly order counts and revenue."""
    return restate_monthly_totals(
        read_raw_table(spark, data_dir, "sales_corrections"),
        read_table(spark, data_dir, "sales_data"),
        str(create_temp_dir(spark, "monthly-totals")),
    )


def _load_and_read_sales(
    spark: SparkSession, data_dir: str, target: load.SalesTarget, replace: bool
) -> DataFrame:
    load.load_sales(
        spark, read_raw_table(spark, data_dir, "staged_sales"), target, replace
    )
    return target.read().select(*SALES_COLUMNS)
