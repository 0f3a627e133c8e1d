"""Revenue reporting plans for the typed sales table ``sales_data``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import breakdowns, monthly, profiles, table_audits, trends
from tallymill.jobs.dashboard import refresh_dashboard
from tallymill.models import seasonality
from tallymill.operators.rows import require_columns
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.parquet import read_table
from tallymill.workspace import create_temp_dir


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales table for ad hoc queries."""
    return require_columns(read_table(spark, data_dir, "sales_data"), SALES_COLUMNS)


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order count, revenue, growth and running total, newest month first."""
    return monthly.monthly_revenue_report(scan_table(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for each month with orders."""
    return monthly.monthly_revenue(scan_table(spark, data_dir)).drop("total_orders")


def monthly_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct order IDs per month without assuming the table's key is unique."""
    return monthly.monthly_distinct_orders(scan_table(spark, data_dir))


def previous_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month and for the previous month with orders."""
    return monthly.with_previous_month(monthly_revenue(spark, data_dir))


def mom_growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth against the previous month with orders."""
    return monthly.with_growth(monthly_revenue(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a running total."""
    return monthly.with_cumulative_revenue(monthly_revenue(spark, data_dir))


def sort_months_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order count and revenue, newest month first."""
    return monthly.sort_by_month_desc(
        monthly.monthly_revenue(scan_table(spark, data_dir))
    )


def calendar_ytd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date total that resets each January."""
    return monthly.calendar_ytd_revenue(scan_table(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day, week, month, quarter and year."""
    return trends.revenue_trend(scan_table(spark, data_dir))


def quarterly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's revenue, growth and share of annual revenue."""
    return trends.quarterly_seasonality(scan_table(spark, data_dir))


def segment_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly growth by region and product over a gap-filled calendar."""
    return trends.segment_calendar_growth(scan_table(spark, data_dir))


def moving_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by region with trailing 7-day and 28-day moving averages."""
    return trends.moving_daily_revenue(scan_table(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and price effects."""
    return trends.price_volume_bridge(scan_table(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue, revenue share and rank by region."""
    return breakdowns.revenue_by_region(scan_table(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue, revenue per unit, revenue share and rank by product."""
    return breakdowns.revenue_by_product(scan_table(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's sales cube by month, region and product, with subtotals."""
    return refresh_dashboard(
        scan_table(spark, data_dir), str(create_temp_dir(spark, "dashboard"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with outlier prices, such as those caused by a misplaced decimal point."""
    return table_audits.find_price_outliers(scan_table(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by product and month."""
    return profiles.order_value_quantiles(scan_table(spark, data_dir))


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's growth trend, controlling for first-quarter seasonality."""
    return seasonality.fit_seasonal_trend(scan_table(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue by region one year ahead, with a backtest on the latest year."""
    return seasonality.forecast_revenue(scan_table(spark, data_dir))
