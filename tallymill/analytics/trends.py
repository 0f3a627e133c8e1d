"""Sales time series reports. Each aggregates the orders once and derives metrics from the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    map_from_entries,
    quarter,
    struct,
    unix_date,
    year,
)

from tallymill.functions.money import growth_pct, money_sum, rounded_pct, rounded_ratio
from tallymill.functions.periods import (
    GRAINS,
    explode_periods,
    calendar_months_between,
    reporting_month,
)
from tallymill.schemas import MONEY_SUM_TYPE


def revenue_trend(sales: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Aggregate order count and revenue by period at each grain, omitting empty periods."""
    daily_df = sales.groupBy("order_date").agg(
        count("*").alias("orders"), F.sum("total").alias("total")
    )
    return (
        daily_df.select(explode_periods("order_date", grains), "orders", "total")
        .groupBy("grain", "period_start")
        .agg(F.sum("orders").alias("total_orders"), money_sum("total").alias("revenue"))
    )


def quarterly_seasonality(sales: DataFrame) -> DataFrame:
    """Compute quarterly revenue, quarter-over-quarter growth and share of annual revenue.

    Growth is relative to the previous quarter that has orders.
    """
    quarterly_df = sales.groupBy(
        year("order_date").alias("sales_year"),
        quarter("order_date").alias("sales_quarter"),
    ).agg(money_sum("total").alias("revenue"))
    revenue = col("revenue")
    windowed_df = quarterly_df.withColumns(
        {
            "previous": lag(revenue).over(
                Window.orderBy("sales_year", "sales_quarter")
            ),
            "whole_year": F.sum(revenue).over(Window.partitionBy("sales_year")),
        }
    )
    return windowed_df.select(
        *quarterly_df.columns,
        growth_pct(revenue, col("previous")).alias("qoq_growth_pct"),
        rounded_pct(revenue, col("whole_year")).alias("year_share_pct"),
    )


def moving_daily_revenue(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily revenue and trailing averages by region, treating missing days as zero."""
    daily_df = sales.groupBy("region", "order_date").agg(
        money_sum("total").alias("revenue")
    )
    window = Window.partitionBy("region").orderBy(unix_date("order_date"))
    sums = {
        days: F.sum("revenue").over(window.rangeBetween(1 - days, 0))
        for days in window_sizes
    }
    return daily_df.withColumns(
        {f"avg_{days}d": sums[days].cast("double") / days for days in window_sizes}
    )


def zero_filled_monthly_revenue(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute monthly ``revenue`` per group, zero-filled over the table's full date range.

    ``month_no`` is the zero-based month index, and ``month_count`` is the number of months.
    """
    date_range_df = sales.agg(
        struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    monthly_df = sales.groupBy(*keys, reporting_month("order_date")).agg(
        F.sum("total").alias("total")
    )
    revenue_by_month = map_from_entries(
        collect_list(struct("reporting_month", "total"))
    )
    return (
        monthly_df.groupBy(*keys)
        .agg(revenue_by_month.alias("by_month"))
        .select("*", date_range_df.scalar().alias("span"))
        .withColumn(
            "month_count", calendar_months_between("span.first", "span.last") + 1
        )
        .selectExpr("*", "explode(sequence(0, month_count - 1)) AS month_no")
        .selectExpr(
            "*", "add_months(trunc(span.first, 'month'), month_no) AS reporting_month"
        )
        .withColumn(
            "revenue",
            F.expr("coalesce(by_month[reporting_month], 0)").cast(MONEY_SUM_TYPE),
        )
        .drop("by_month", "span")
    )


def segment_calendar_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by region and product."""
    segment_keys = ["region", "product"]
    window = Window.partitionBy(*segment_keys).orderBy("reporting_month")
    revenue = col("revenue")
    lag_exprs = {"month_ago": lag(revenue, 1), "year_ago": lag(revenue, 12)}
    return (
        zero_filled_monthly_revenue(sales, segment_keys)
        .withColumns({name: expr.over(window) for name, expr in lag_exprs.items()})
        .select(
            *segment_keys,
            "reporting_month",
            "revenue",
            growth_pct(revenue, col("month_ago")).alias("mom_growth_pct"),
            growth_pct(revenue, col("year_ago")).alias("yoy_growth_pct"),
        )
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and price effects.

    The baseline is the product's previous month with orders. The volume effect is the change in
    units times the baseline revenue per unit, and the price effect is the remainder.
    """
    monthly_df = sales.groupBy("product", reporting_month("order_date")).agg(
        F.sum("quantity").alias("units"), money_sum("total").alias("revenue")
    )
    window = Window.partitionBy("product").orderBy("reporting_month")
    previous = lag(struct("reporting_month", "units", "revenue")).over(window)
    volume_effect = rounded_ratio(
        F.expr("(units - before.units) * before.revenue"), col("before.units")
    )
    return (
        monthly_df.withColumn("before", previous)
        .filter("before IS NOT NULL")
        .withColumn("volume_effect", volume_effect)
        .selectExpr(
            "product",
            "reporting_month",
            "before.reporting_month AS previous_month",
            "units",
            "revenue",
            "revenue - before.revenue AS revenue_change",
            "volume_effect",
            "revenue - before.revenue - volume_effect AS price_effect",
        )
    )
