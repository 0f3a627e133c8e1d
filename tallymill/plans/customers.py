"""Customer analytics plans for the booked transactions in ``revenue_data``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import customers
from tallymill.models import customer_clusters
from tallymill.sources.parquet import read_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by spend relative to the mean, with order count and last purchase."""
    return customers.customer_segments(read_table(spark, data_dir, "revenue_data"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(read_table(spark, data_dir, "revenue_data"))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its per-customer sequence number and running spend."""
    return customers.customer_running_spend(read_table(spark, data_dir, "revenue_data"))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share of revenue."""
    return customers.customer_concentration(read_table(spark, data_dir, "revenue_data"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase-month cohort."""
    return customers.customer_cohort_retention(
        read_table(spark, data_dir, "revenue_data")
    )


def customer_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue change by new, returning, growing, shrinking and lapsed customers."""
    return customers.customer_revenue_movements(
        read_table(spark, data_dir, "revenue_data")
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four clusters fitted to the data."""
    return customer_clusters.cluster_customers(
        read_table(spark, data_dir, "revenue_data")
    )
