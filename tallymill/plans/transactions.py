"""Clean the ``raw_transactions`` feed and report on booked transactions in ``revenue_data``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import breakdowns, transaction_audits
from tallymill.analytics.monthly import build_transaction_report
from tallymill.jobs.clean import clean_transaction_feed
from tallymill.jobs.end_to_end import run_transactions
from tallymill.jobs.tables import transaction_table
from tallymill.models import lost_revenue
from tallymill.operators import dedup, transaction_cleaning
from tallymill.schemas import TRANSACTION_COLUMNS
from tallymill.sources.parquet import read_raw_table, read_table
from tallymill.workspace import create_temp_dir

log = logging.getLogger(__name__)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the feed, returning one typed row per order with recovered revenue."""
    raw_df = read_raw_table(spark, data_dir, "raw_transactions")
    return clean_transaction_feed(
        spark, raw_df, str(create_temp_dir(spark, "transactions"))
    ).rows


def transactions_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned feed into booked transactions and return monthly revenue and growth."""
    table = transaction_table(spark, str(create_temp_dir(spark, "transactions")))
    table.replace(read_table(spark, data_dir, "revenue_data"))
    raw_df = read_raw_table(spark, data_dir, "raw_transactions")
    return run_transactions(spark, raw_df, table).drop("total_orders")


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each distinct row with its first row ID and copy count."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return dedup.dedup_exact_rows(raw_df.select("row_id", *TRANSACTION_COLUMNS))


def transaction_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known data quality defect in the feed by month."""
    raw_df = read_raw_table(spark, data_dir, "raw_transactions")
    return transaction_audits.transaction_defect_report(raw_df)


def revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much unparseable revenue in the feed can be recomputed from its components."""
    return transaction_audits.revenue_recovery_summary(
        read_raw_table(spark, data_dir, "raw_transactions")
    )


def repair_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled prices, by product and currency, for orders with no parseable price."""
    raw_df = read_raw_table(spark, data_dir, "raw_transactions")
    return transaction_cleaning.repair_unit_prices(raw_df)


def impute_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for each order that has no stated revenue."""
    estimates = lost_revenue.impute_lost_revenue(
        read_raw_table(spark, data_dir, "raw_transactions")
    )
    log.info("mean absolute error on rebuilt orders: %s", estimates.mean_absolute_error)
    return estimates.rows


def transaction_mom_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth for booked transactions, latest month first."""
    return build_transaction_report(read_table(spark, data_dir, "revenue_data")).drop(
        "total_orders"
    )


def revenue_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked transactions whose revenue does not reconcile with its components."""
    return transaction_audits.find_revenue_mismatches(
        read_table(spark, data_dir, "revenue_data")
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each country and month."""
    return breakdowns.top_products_by_country(
        read_table(spark, data_dir, "revenue_data")
    )


def channel_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue components by year, currency, channel and payment method."""
    return breakdowns.channel_revenue_breakdown(
        read_table(spark, data_dir, "revenue_data")
    )
