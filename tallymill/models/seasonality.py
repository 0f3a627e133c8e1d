"""Trend and seasonality models for monthly revenue.

Both models are least-squares fits with a shared slope and one intercept per season. This has a
closed-form solution: the slope comes from time and revenue centered on their seasonal means. All
series are therefore fitted at once using aggregations, with no per-series model object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    quarter,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
)

from tallymill.analytics.trends import zero_filled_monthly_revenue
from tallymill.functions.periods import reporting_month

_MONTHS_PER_YEAR = 12


def fit_seasonal_trend(sales: DataFrame) -> DataFrame:
    """Fit a base level, monthly growth and first-quarter lift to each product's monthly revenue.

    All three coefficients are null if the data spans less than a year.
    """
    series = zero_filled_monthly_revenue(sales, ["product"]).withColumn(
        "season", quarter("reporting_month") == 1
    )
    coefficients = _fit(series, ["product", "month_count"])
    coefficient_exprs = {
        "base_level": "levels[false]",
        "monthly_growth": "slope",
        "q1_lift": "levels[true] - levels[false]",
    }
    return coefficients.selectExpr(
        "product",
        "month_count",
        *(
            f"if(month_count >= {_MONTHS_PER_YEAR}, {expr}, NULL) AS {name}"
            for name, expr in coefficient_exprs.items()
        ),
    )


def forecast_revenue(sales: DataFrame) -> DataFrame:
    """Forecast each region's next twelve months, and backtest its last twelve using earlier data.

    The model has a slope and one intercept per calendar month. A month in which no order has any
    revenue is treated as missing data rather than seasonality, and is excluded from training.
    Returns no rows if the data spans less than two years.
    """
    months_with_revenue = (
        sales.filter("total != 0")
        .agg(collect_set(reporting_month("order_date")))
        .scalar()
    )
    series = (
        zero_filled_monthly_revenue(sales, ["region"])
        .filter(f"month_count >= {2 * _MONTHS_PER_YEAR}")
        .select(
            "*",
            array_contains(months_with_revenue, col("reporting_month")).alias("booked"),
        )
        .selectExpr(
            "*",
            f"month_no % {_MONTHS_PER_YEAR} AS season",
            f"stack(2, 'backtest', 0, 'future', {_MONTHS_PER_YEAR}) AS (phase, months_ahead)",
        )
    )
    train_df = series.filter(
        f"booked AND month_no < month_count - {_MONTHS_PER_YEAR} + months_ahead"
    )
    coefficients = _fit(train_df, ["region", "phase"])
    forecast_sql = (
        "coalesce(levels[season], mean_level) + slope * (month_no + months_ahead)"
    )
    return (
        series.filter(f"month_no >= month_count - {_MONTHS_PER_YEAR}")
        .join(coefficients, ["region", "phase"], "left")
        .selectExpr(
            "region",
            "add_months(reporting_month, months_ahead) AS reporting_month",
            "phase",
            "if(months_ahead = 0, revenue, NULL) AS actual_revenue",
            f"coalesce({forecast_sql}, 0) AS forecast_revenue",
        )
    )


def _fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group's ``slope``, map of intercepts by season (``levels``) and ``mean_level``."""
    season_stats = series.groupBy(*keys, "season").agg(
        avg("month_no").alias("mean_time"),
        avg(col("revenue").cast("double")).alias("mean_revenue"),
        regr_sxy("revenue", "month_no").alias("covariation"),
        regr_sxx("revenue", "month_no").alias("variation"),
    )

    def sum_over_seasons(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    slope = coalesce(
        try_divide(sum_over_seasons("covariation"), sum_over_seasons("variation")),
        lit(0.0),
    )
    return (
        season_stats.withColumn("slope", slope)
        .withColumn("level", F.expr("mean_revenue - slope * mean_time"))
        .groupBy(*keys)
        .agg(
            F.max("slope").alias("slope"),
            map_from_entries(collect_list(struct("season", "level"))).alias("levels"),
            avg("level").alias("mean_level"),
        )
    )
