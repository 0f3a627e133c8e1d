"""Refresh the summary tables used by dashboards."""

from pyspark.sql import DataFrame

from tallymill.analytics.breakdowns import build_dashboard_summary
from tallymill.analytics.profiles import build_monthly_sketches
from tallymill.sources.stored_table import publish


def refresh_dashboard(sales: DataFrame, output_path: str) -> DataFrame:
    """Overwrite and return the summary table. A failure leaves the previous version intact."""
    return publish(build_dashboard_summary(sales), output_path).read()


def refresh_sketches(feed: DataFrame, output_path: str) -> DataFrame:
    """Overwrite and return the monthly sketches table for the raw transaction feed.

    ``estimate_distinct_by_period`` derives monthly, quarterly and yearly distinct counts from
    this table alone.
    """
    return publish(build_monthly_sketches(feed), output_path).read()
