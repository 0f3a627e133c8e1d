"""Sampling and defect injection plans for clean transactions, all using the default seed."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import transaction_audits
from tallymill.jobs.messy_sample import make_messy_sample
from tallymill.operators import defects, sampling
from tallymill.schemas import TRANSACTION_COLUMNS
from tallymill.sources.parquet import read_file_table, read_table
from tallymill.workspace import create_temp_dir


def make_messy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 workbook rows, inject defects and return the rows as written to CSV."""
    workbooks_df = read_file_table(spark, data_dir, "revenue_workbooks")
    return make_messy_sample(
        spark, workbooks_df, f"{create_temp_dir(spark, 'messy')}/sample"
    ).rows


def sample_exact_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 200 transactions."""
    return sampling.sample_exact_n(_read_transactions(spark, data_dir), ["order_id"])


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject null transaction IDs and blank customer names, each in an exact fraction of rows."""
    df = _read_transactions(spark, data_dir, "transaction_id", "customer_full_name")
    return defects.inject_tokens(df, defects.MISSING_VALUES)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set an exact fraction of transaction IDs to null."""
    df = _read_transactions(spark, data_dir, "transaction_id")
    return defects.inject_tokens(df, [defects.NULLED_IDS])


def inject_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an exact fraction of customer names with blanks."""
    df = _read_transactions(spark, data_dir, "customer_full_name")
    return defects.inject_tokens(df, [defects.BLANKED_NAMES])


def inject_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast revenues and prices to strings, replacing exact fractions with error codes and words."""
    df = _read_transactions(spark, data_dir, "revenue", "unit_price")
    return defects.inject_tokens(df, defects.BAD_NUMBERS).select(*df.columns)


def inject_format_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject day-first dates, inconsistent product casing and padded countries into some rows."""
    df = _read_transactions(
        spark, data_dir, "transaction_timestamp", "product_name", "customer_country"
    )
    return defects.inject_format_noise(df)


def inject_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamps to strings, formatting some as day-first dates."""
    df = _read_transactions(spark, data_dir, "transaction_timestamp")
    return defects.inject_date_formats(df, "transaction_timestamp")


def inject_case_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert some product names to lowercase and some to uppercase."""
    return defects.inject_case_noise(
        _read_transactions(spark, data_dir, "product_name"), "product_name"
    )


def inject_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad some country values with leading and trailing spaces."""
    df = _read_transactions(spark, data_dir, "customer_country")
    return defects.inject_padding(df, "customer_country")


def damage_recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether cleaning recovers each booked order's revenue after defect injection."""
    return transaction_audits.simulate_revenue_recovery(
        _read_transactions(spark, data_dir)
    )


def _read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read booked transactions with ``order_id`` and ``columns``, or all columns by default."""
    selected_columns = ("order_id", *columns) if columns else TRANSACTION_COLUMNS
    return read_table(spark, data_dir, "revenue_data").select(*selected_columns)
