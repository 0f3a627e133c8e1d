"""Monthly revenue, growth and running totals.

Fact rows are aggregated first, so the windows here process only one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lag, year

from tallymill.functions.money import growth_pct, money_sum
from tallymill.functions.periods import reporting_month


def monthly_revenue(
    orders: DataFrame, date_col: str = "order_date", amount_col: str = "total"
) -> DataFrame:
    """Return order count and exact revenue for each month with data. Expects one row per order.

    The key is unique, so a row count gives the order count without reading or shuffling order ids.
    """
    return orders.groupBy(reporting_month(date_col)).agg(
        count("*").alias("total_orders"),
        money_sum(amount_col).alias("current_month_revenue"),
    )


def monthly_distinct_orders(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return the exact distinct order count per month. The input may contain duplicate orders."""
    return df.groupBy(reporting_month(date_col)).agg(
        count_distinct("order_id").alias("total_orders")
    )


def with_previous_month(monthly_df: DataFrame) -> DataFrame:
    """Add the revenue of the previous month with data."""
    previous_revenue = lag("current_month_revenue").over(
        Window.orderBy("reporting_month")
    )
    return monthly_df.withColumn("previous_month_revenue", previous_revenue)


def with_growth(monthly_df: DataFrame) -> DataFrame:
    """Add the previous month's revenue and month-over-month growth (null if that revenue is 0)."""
    growth = growth_pct(col("current_month_revenue"), col("previous_month_revenue"))
    return with_previous_month(monthly_df).withColumn("mom_growth_pct", growth)


def with_cumulative_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add a running revenue total. Despite its name, ``ytd_cumulative_revenue`` never resets."""
    running_window = Window.orderBy("reporting_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_df.withColumn(
        "ytd_cumulative_revenue", F.sum("current_month_revenue").over(running_window)
    )


def sort_by_month_desc(monthly_df: DataFrame) -> DataFrame:
    """Sort by reporting month in descending order."""
    return monthly_df.orderBy(desc("reporting_month"))


def build_monthly_report(monthly_df: DataFrame) -> DataFrame:
    """Build the full report from the output of :func:`monthly_revenue`."""
    return sort_by_month_desc(with_cumulative_revenue(with_growth(monthly_df)))


def monthly_revenue_report(sales: DataFrame) -> DataFrame:
    """Report monthly order count, revenue, growth and running total for the sales table."""
    return build_monthly_report(monthly_revenue(sales))


def monthly_transaction_revenue(transactions: DataFrame) -> DataFrame:
    """Compute :func:`monthly_revenue` for typed transactions, without currency conversion."""
    return monthly_revenue(transactions, "transaction_timestamp", "revenue")


def build_transaction_report(transactions: DataFrame) -> DataFrame:
    """Report monthly order count, revenue and growth for typed transactions, newest first."""
    return sort_by_month_desc(with_growth(monthly_transaction_revenue(transactions)))


def calendar_ytd_revenue(sales: DataFrame) -> DataFrame:
    """Return monthly revenue and calendar year-to-date revenue."""
    ytd_window = Window.partitionBy(year("reporting_month")).orderBy("reporting_month")
    return monthly_revenue(sales).select(
        "reporting_month",
        "current_month_revenue",
        F.sum("current_month_revenue").over(ytd_window).alias("ytd_revenue"),
    )
