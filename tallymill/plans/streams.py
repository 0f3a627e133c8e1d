"""Plans that run the streaming jobs by replaying input tables as micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.monthly import sort_by_month_desc
from tallymill.plans.loading import copy_sales_table
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.parquet import table_path
from tallymill.streaming import cleaning, corrections, growth
from tallymill.streaming.deliveries import replay, create_aggregation_session
from tallymill.workspace import create_temp_dir


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales and return the cleaned table."""
    temp_dir = create_temp_dir(spark, "stream")
    table = cleaning.get_cleaned_table(spark, f"{temp_dir}/cleaned")
    stream = replay(spark, table_path(data_dir, "raw_sales"), "row_id")
    cleaning.start_cleaning(stream, table, f"{temp_dir}/checkpoint").awaitTermination()
    return table.read().select(*SALES_COLUMNS)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales and count rejects by reason over a 7-day sliding arrival window."""
    temp_dir = create_temp_dir(spark, "stream")
    table = cleaning.get_reject_counts_table(spark, f"{temp_dir}/windows")
    stream = replay(
        create_aggregation_session(spark), table_path(data_dir, "raw_sales"), "row_id"
    )
    cleaning.start_reject_monitor(
        stream, table, f"{temp_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all booked transactions and return monthly revenue and growth."""
    temp_dir = create_temp_dir(spark, "stream")
    table = growth.get_growth_table(spark, f"{temp_dir}/report")
    stream = replay(
        create_aggregation_session(spark),
        table_path(data_dir, "revenue_data"),
        "order_id",
    )
    growth.start_growth_report(
        stream, table, f"{temp_dir}/checkpoint"
    ).awaitTermination()
    return sort_by_month_desc(table.read())


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed corrections into a copy of the sales table and return its rows."""
    temp_dir = create_temp_dir(spark, "stream")
    table = copy_sales_table(spark, data_dir)
    quarantine_table = corrections.get_quarantine_table(spark, f"{temp_dir}/set_aside")
    stream = replay(spark, table_path(data_dir, "sales_corrections"), "row_id")
    corrections.start_upserts(
        stream, table, quarantine_table, f"{temp_dir}/checkpoint"
    ).awaitTermination()
    return table.read().select(*SALES_COLUMNS, "last_batch_id")


def stream_restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all corrections and return the restated monthly revenue report."""
    temp_dir = create_temp_dir(spark, "stream")
    table = copy_sales_table(spark, data_dir)
    stream = replay(spark, table_path(data_dir, "sales_corrections"), "row_id")
    corrections.start_restated_report(
        stream, table, f"{temp_dir}/checkpoint"
    ).awaitTermination()
    return corrections.read_restated_report(table)
