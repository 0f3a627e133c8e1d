"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.revenue`."""

from tallymill.plans.cells_sql import growth, month, ratio
from tallymill.plans.cleaning_sql import SALES_COLUMNS_SQL


def monthly_report(
    source: str, date_col: str = "order_date", amount_col: str = "total"
) -> str:
    """Build the monthly revenue report query for a table or parenthesized subquery."""
    return f"""
        SELECT *, {growth("current_month_revenue", "previous_month_revenue")} AS mom_growth_pct,
               sum(current_month_revenue) OVER (ORDER BY reporting_month) AS ytd_cumulative_revenue
        FROM (SELECT {month(date_col)} AS reporting_month, count(DISTINCT order_id) AS total_orders,
                     sum({amount_col}) AS current_month_revenue,
                     lag(sum({amount_col})) OVER (ORDER BY reporting_month) AS previous_month_revenue
              FROM {source} GROUP BY reporting_month)
        ORDER BY reporting_month DESC"""


SCAN_TABLE = f"SELECT {SALES_COLUMNS_SQL} FROM sales_data"

MONTHLY_REVENUE_REPORT = monthly_report("sales_data")


def _select_report_columns(columns: str) -> str:
    return f"SELECT reporting_month, {columns} FROM ({MONTHLY_REVENUE_REPORT})"


MONTHLY_REVENUE = _select_report_columns("current_month_revenue")
MONTHLY_DISTINCT_ORDERS = _select_report_columns("total_orders")
PREVIOUS_MONTH_REVENUE = _select_report_columns(
    "current_month_revenue, previous_month_revenue"
)
MOM_GROWTH_PCT = _select_report_columns(
    "current_month_revenue, previous_month_revenue, mom_growth_pct"
)
CUMULATIVE_REVENUE = _select_report_columns(
    "current_month_revenue, ytd_cumulative_revenue"
)
SORT_MONTHS_DESC = _select_report_columns("total_orders, current_month_revenue")

CALENDAR_YTD_REVENUE = f"""
    SELECT *, sum(current_month_revenue)
                OVER (PARTITION BY year(reporting_month) ORDER BY reporting_month) AS ytd_revenue
    FROM ({MONTHLY_REVENUE})"""

REVENUE_TREND = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', order_date)::DATE AS period_start,
               count(*) AS total_orders, sum(total) AS revenue
        FROM sales_data GROUP BY period_start"""
    for grain in ("day", "week", "month", "quarter", "year")
)

QUARTERLY_SEASONALITY = f"""
    SELECT sales_year, sales_quarter, revenue, {growth("revenue", "previous")} AS qoq_growth_pct,
           {ratio("100 * revenue", "whole_year")} AS year_share_pct
    FROM (SELECT year(order_date)::INTEGER AS sales_year,
                 quarter(order_date)::INTEGER AS sales_quarter, sum(total) AS revenue,
                 lag(revenue) OVER (ORDER BY sales_year, sales_quarter) AS previous,
                 sum(revenue) OVER (PARTITION BY sales_year) AS whole_year
          FROM sales_data GROUP BY 1, 2)"""


def _dense_monthly_revenue_query(group_cols: str) -> str:
    """Build a query for zero-filled monthly revenue per group; ``t`` is the month index."""
    first_month = month("min(order_date)")
    last_month = month("max(order_date)")
    return f"""
        SELECT {group_cols}, reporting_month, coalesce(revenue, 0) AS revenue,
               row_number() OVER (PARTITION BY {group_cols} ORDER BY reporting_month) - 1 AS t
        FROM (SELECT *, unnest((SELECT generate_series({first_month}, {last_month}, INTERVAL 1 MONTH)
                                FROM sales_data))::DATE AS reporting_month
              FROM (SELECT DISTINCT {group_cols} FROM sales_data))
        LEFT JOIN (SELECT {group_cols}, {month("order_date")} AS reporting_month, sum(total) AS revenue
                   FROM sales_data GROUP BY ALL) USING ({group_cols}, reporting_month)"""


SEGMENT_CALENDAR_GROWTH = f"""
    SELECT region, product, reporting_month, revenue,
           {growth("revenue", "month_ago")} AS mom_growth_pct,
           {growth("revenue", "year_ago")} AS yoy_growth_pct
    FROM (SELECT *, lag(revenue) OVER months AS month_ago, lag(revenue, 12) OVER months AS year_ago
          FROM ({_dense_monthly_revenue_query("region, product")})
          WINDOW months AS (PARTITION BY region, product ORDER BY reporting_month))"""

# Least squares with two predictors: solve the normal equations using Cramer's rule.
SEASONAL_TREND_FIT = f"""
    WITH series AS (
        SELECT product, t, (month(reporting_month) <= 3)::INTEGER AS q, revenue::DOUBLE AS y
        FROM ({_dense_monthly_revenue_query("product")})),
    fits AS (
        SELECT product, count(*)::INTEGER AS month_count,
               CASE WHEN month_count >= 12
                    THEN var_pop(t) * var_pop(q) - covar_pop(t, q) ^ 2 END AS det,
               (covar_pop(y, t) * var_pop(q) - covar_pop(y, q) * covar_pop(t, q)) / det AS slope,
               (covar_pop(y, q) * var_pop(t) - covar_pop(y, t) * covar_pop(t, q)) / det AS lift,
               avg(y) - slope * avg(t) - lift * avg(q) AS base_level
        FROM series GROUP BY product)
    SELECT product, month_count, base_level, slope AS monthly_growth, lift AS q1_lift FROM fits"""

MOVING_DAILY_REVENUE = """
    WITH days AS (SELECT region, order_date, sum(total) AS revenue FROM sales_data GROUP BY ALL)
    SELECT today.*,
           sum(past.revenue) FILTER (past.order_date > today.order_date - 7)::DOUBLE / 7 AS avg_7d,
           sum(past.revenue)::DOUBLE / 28 AS avg_28d
    FROM days AS today JOIN days AS past
      ON past.region = today.region
     AND past.order_date BETWEEN today.order_date - 27 AND today.order_date
    GROUP BY ALL"""

PRICE_VOLUME_BRIDGE = f"""
    SELECT product, reporting_month, previous_month, units, revenue,
           revenue - old_revenue AS revenue_change,
           {ratio("(units - old_units) * old_revenue", "old_units")} AS volume_effect,
           revenue_change - volume_effect AS price_effect
    FROM (SELECT product, {month("order_date")} AS reporting_month,
                 sum(quantity)::BIGINT AS units, sum(total) AS revenue,
                 lag(reporting_month) OVER months AS previous_month,
                 lag(units) OVER months AS old_units, lag(revenue) OVER months AS old_revenue
          FROM sales_data GROUP BY 1, 2
          WINDOW months AS (PARTITION BY product ORDER BY reporting_month))
    WHERE previous_month IS NOT NULL"""

_SHARE_AND_RANK_COLUMNS = f"""
    {ratio("100 * revenue", "sum(revenue) OVER ()")} AS share_pct,
    CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank"""

REVENUE_BY_REGION = f"""
    SELECT region, count(*) AS total_orders, sum(total) AS revenue, {_SHARE_AND_RANK_COLUMNS}
    FROM sales_data GROUP BY region"""

REVENUE_BY_PRODUCT = f"""
    SELECT product, sum(quantity)::BIGINT AS units, sum(total) AS revenue,
           {ratio("revenue", "units")} AS revenue_per_unit, {_SHARE_AND_RANK_COLUMNS}
    FROM sales_data GROUP BY product"""

DASHBOARD_REFRESH = f"""
    SELECT {month("order_date")} AS reporting_month, region, product, count(*) AS order_count,
           sum(quantity)::BIGINT AS units, sum(total) AS revenue,
           {ratio("revenue", "order_count")} AS avg_order_value
    FROM sales_data GROUP BY CUBE (reporting_month, region, product) HAVING count(*) > 0"""

PRICE_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, {month("order_date")} AS reporting_month,
               quantile_disc(price, 0.5)
                 OVER (PARTITION BY product, reporting_month) AS median_price
        FROM sales_data)
    SELECT order_id, product, price, median_price,
           quantile_disc(abs(price - median_price), 0.5)
             OVER (PARTITION BY product, reporting_month)::DECIMAL(14,2) AS median_deviation
    FROM centred QUALIFY abs(price - median_price) > 5 * median_deviation"""
