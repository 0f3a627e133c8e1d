"""Data quality audits and profiles of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.analytics import cleaning_audits, profiles
from tallymill.jobs.clean import quarantine_rejected_rows
from tallymill.jobs.dashboard import refresh_sketches
from tallymill.jobs.salvage import salvage_sales
from tallymill.schemas import SALES_COLUMNS, TRANSACTION_COLUMNS
from tallymill.sources.parquet import read_raw_table, read_table
from tallymill.workspace import create_temp_dir


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw sales rows that cleaning rejects and return them with the reason."""
    raw = read_raw_table(spark, data_dir, "raw_sales")
    return quarantine_rejected_rows(raw, str(create_temp_dir(spark, "quarantine")))


def salvage_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected orders where possible and return the rows written for the loader."""
    split = cleaning_audits.split_by_validity(
        read_raw_table(spark, data_dir, "raw_sales")
    )
    labels = read_table(spark, data_dir, "product_labels")
    output_path = f"{create_temp_dir(spark, 'salvaged')}/sales"
    return salvage_sales(
        spark, split.invalid_rows, split.valid, labels, output_path
    ).rows


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each cleaning stage and the rows retained, per daily export."""
    return cleaning_audits.row_count_audit(read_raw_table(spark, data_dir, "raw_sales"))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate orders are identical or conflicting, and what cleaning discards."""
    return cleaning_audits.duplicate_order_conflicts(
        read_raw_table(spark, data_dir, "raw_sales")
    )


def cleaning_revenue_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from rows that were usable only after repair."""
    return cleaning_audits.cleaning_revenue_gain(
        read_raw_table(spark, data_dir, "raw_sales")
    )


def total_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders whose source total is missing or incorrect."""
    return cleaning_audits.total_mismatch_audit(
        read_raw_table(spark, data_dir, "raw_sales")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each month's revenue by arrival delay in months."""
    return cleaning_audits.late_arrival_report(
        read_raw_table(spark, data_dir, "raw_sales")
    )


def reconcile_export_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned export with the sales table by month."""
    return cleaning_audits.reconcile_export_with_table(
        read_raw_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "sales_data"),
    )


def ambiguous_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date strings that the cleaning and loading steps would parse as different dates."""
    return cleaning_audits.ambiguous_date_audit(
        read_table(spark, data_dir, "raw_sales")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column: missing, padded and distinct counts, max length and mode."""

    def profile_table(table_name: str, columns: tuple[str, ...]) -> DataFrame:
        df = read_raw_table(spark, data_dir, table_name)
        return profiles.profile_columns(df, columns).select(
            lit(table_name).alias("table_name"), "*"
        )

    sales_profile = profile_table("raw_sales", SALES_COLUMNS)
    return sales_profile.union(profile_table("raw_transactions", TRANSACTION_COLUMNS))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a raw sales column, such as default ids."""
    return profiles.find_frequent_values(
        read_table(spark, data_dir, "raw_sales"), SALES_COLUMNS
    )


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers in the raw feed per month, quarter and year."""
    transactions = read_table(spark, data_dir, "raw_transactions")
    sketches = refresh_sketches(transactions, str(create_temp_dir(spark, "sketches")))
    return profiles.estimate_distinct_by_period(sketches)
