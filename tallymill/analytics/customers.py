"""Customer spend analytics.

Customers are keyed by trimmed name, and rows without a name are excluded. Spend treats null
revenue as zero and sums currencies without conversion. A shared name such as a guest checkout can
cause heavy key skew, so no step sends all of a customer's orders to a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_diff,
    expr,
    lag,
    lit,
    nullif,
    to_date,
    when,
)

from tallymill.functions.money import money_sum_or_zero, unrounded_pct
from tallymill.functions.periods import calendar_months_between, reporting_month
from tallymill.functions.text import WHITESPACE_CHARS, strip_whitespace
from tallymill.operators.running import exact_quantiles, with_running_aggregates
from tallymill.schemas import MONEY_SUM_TYPE
from tallymill.workspace import materialize

# Segment thresholds as multiples of mean spend: high is at or above its ratio, low is below its own.
HIGH_SPEND_RATIO = Fraction(3, 2)
LOW_SPEND_RATIO = Fraction(1, 2)

_NUM_RFM_BUCKETS = 5


def filter_orders_with_customer(transactions: DataFrame) -> DataFrame:
    """Add a trimmed ``customer_name`` and drop transactions where it is null or empty."""
    trimmed = transactions.withColumn(
        "customer_name", strip_whitespace("customer_full_name", WHITESPACE_CHARS)
    )
    return trimmed.filter("customer_name != ''")


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Return ``order_count``, ``spend`` and ``last_purchase`` per customer."""
    return (
        filter_orders_with_customer(transactions)
        .groupBy("customer_name")
        .agg(
            count("*").alias("order_count"),
            money_sum_or_zero("revenue").alias("spend"),
            F.max("transaction_timestamp").alias("last_purchase"),
        )
    )


def customer_activity(transactions: DataFrame) -> DataFrame:
    """Return recency (days as of the table's latest date), order count and spend per customer."""
    max_date = transactions.agg(to_date(F.max("transaction_timestamp"))).scalar()
    recency = date_diff(max_date, to_date("last_purchase")).alias("recency_days")
    return customer_totals(transactions).select(
        "customer_name", recency, "order_count", "spend"
    )


def customer_segments(
    transactions: DataFrame,
    high_ratio: Fraction = HIGH_SPEND_RATIO,
    low_ratio: Fraction = LOW_SPEND_RATIO,
) -> DataFrame:
    """Classify each customer as ``high``, ``mid`` or ``low`` relative to the mean spend."""
    customers = materialize(customer_totals(transactions), "customers")
    global_totals = customers.selectExpr(
        "struct(count(*) AS size, sum(spend) AS spend)"
    ).scalar()

    def meets_threshold(ratio: Fraction) -> Column:
        """Compare by cross-multiplying, so rounding the mean cannot misclassify boundary values."""
        return expr(
            f"spend * everyone.size * {ratio.denominator}"
            f" >= everyone.spend * {ratio.numerator}"
        )

    segment = (
        when(meets_threshold(high_ratio), "high")
        .when(meets_threshold(low_ratio), "mid")
        .otherwise("low")
    )
    with_totals = customers.select("*", global_totals.alias("everyone"))
    return with_totals.select(*customers.columns, segment.alias("segment"))


def customer_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend by quintile, from 1 (worst) to 5 (best).

    A score increases by one for each quintile boundary the value exceeds, so twelve exact
    quantiles replace three global rankings.
    """
    customers = materialize(customer_activity(transactions), "customers")
    metrics = {"r_score": "-recency_days", "f_score": "order_count", "m_score": "spend"}
    stack_args = ", ".join(
        f"'{name}', cast({metric} AS {MONEY_SUM_TYPE})"
        for name, metric in metrics.items()
    )
    values = customers.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (score, merit)"
    )
    histogram = materialize(values.groupBy("score", "merit").count(), "merits")
    quintiles = {
        f"quintile_{n}": Fraction(n, _NUM_RFM_BUCKETS)
        for n in range(1, _NUM_RFM_BUCKETS)
    }
    quantile_rows = exact_quantiles(
        histogram, ["score"], ["merit"], quintiles
    ).collect()
    boundaries = {name: values for name, *values in quantile_rows}

    def score_sql(name: str) -> str:
        points = [
            f"int({metrics[name]} > {boundary:f})"
            for boundary in boundaries.get(name, ())
        ]
        return f"{' + '.join(['1', *points])} AS {name}"

    return customers.selectExpr("*", *map(score_sql, metrics))


def customer_concentration(transactions: DataFrame) -> DataFrame:
    """Rank customers by descending spend, with cumulative spend and cumulative revenue share."""
    customer_spend = customer_totals(transactions).select("customer_name", "spend")
    customers = materialize(customer_spend, "customers").withColumn(
        "falling_spend", -col("spend")
    )
    ranked = with_running_aggregates(
        customers,
        keys=[],
        order=["falling_spend", "customer_name"],
        sums_before={"customers_above": lit(1), "spend_above": col("spend")},
        totals={"all_spend": col("spend")},
    )
    cumulative = (col("spend_above") + col("spend")).cast(MONEY_SUM_TYPE)
    return ranked.select(
        "customer_name",
        "spend",
        (col("customers_above") + 1).alias("spend_rank"),
        cumulative.alias("cumulative_spend"),
        unrounded_pct(cumulative, col("all_spend")).alias("cumulative_pct"),
    )


def customer_running_spend(transactions: DataFrame) -> DataFrame:
    """Number each customer's orders, with days since the previous order and running spend."""
    orders = filter_orders_with_customer(transactions).selectExpr(
        "order_id",
        "customer_name",
        "transaction_timestamp",
        "coalesce(revenue, 0) AS amount",
    )
    order_date = to_date("transaction_timestamp")
    history = with_running_aggregates(
        orders,
        keys=["customer_name"],
        order=["transaction_timestamp", "order_id"],
        sums_before={"earlier_orders": lit(1), "earlier_spend": col("amount")},
        maxima_before={"previous_day": order_date},
    )
    return history.select(
        "order_id",
        "customer_name",
        (col("earlier_orders") + 1).alias("order_no"),
        date_diff(order_date, "previous_day").alias("days_since_previous"),
        (col("earlier_spend") + col("amount"))
        .cast(MONEY_SUM_TYPE)
        .alias("running_spend"),
    )


def customer_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    active_months = (
        filter_orders_with_customer(transactions)
        .groupBy("customer_name", reporting_month("transaction_timestamp"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    first_month = F.min("reporting_month").over(Window.partitionBy("customer_name"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", calendar_months_between("cohort_month", "reporting_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
        .withColumn(
            "retention_pct", unrounded_pct(col("active_customers"), col("cohort_size"))
        )
    )


def customer_revenue_movements(transactions: DataFrame) -> DataFrame:
    """Break down the revenue change from the previous month with data by customer movement.

    Movements are new, returned, growth, shrink and lapsed. Rows without a customer name are
    included here as ``unnamed_change``, so the six components sum to the total change.
    """
    name = nullif(
        strip_whitespace("customer_full_name", WHITESPACE_CHARS), lit("")
    ).alias("customer_name")
    monthly_spend = materialize(
        transactions.groupBy(name, reporting_month("transaction_timestamp")).agg(
            money_sum_or_zero("revenue").alias("spend")
        ),
        "spends",
    )
    month_window = Window.orderBy("reporting_month")
    months = monthly_spend.select("reporting_month").distinct()
    months = months.withColumn(
        "previous_month", lag("reporting_month").over(month_window)
    )
    # Each customer partition has at most one row per month, regardless of order count.
    customer_window = month_window.partitionBy("customer_name")
    movement = """CASE WHEN customer_name IS NULL THEN 'unnamed'
                       WHEN last_month IS NULL THEN 'new'
                       WHEN last_month != previous_month THEN 'returned'
                       WHEN spend > last_spend THEN 'growth' ELSE 'shrink' END"""

    def sum_movements(amount: str, *movements: str) -> Column:
        return money_sum_or_zero(when(col("movement").isin(*movements), expr(amount)))

    def lag_amount(amount: str) -> Column:
        return lag(expr(amount), 1, 0).over(month_window)

    return (
        monthly_spend.withColumn(
            "last_month", lag("reporting_month").over(customer_window)
        )
        .withColumn("last_spend", lag("spend").over(customer_window))
        .join(broadcast(months), "reporting_month")
        .withColumn("movement", expr(movement))
        .groupBy("reporting_month")
        .agg(
            money_sum_or_zero("spend").alias("revenue"),
            *(
                sum_movements("spend", m).alias(f"{m}_change")
                for m in ("new", "returned")
            ),
            *(
                sum_movements("spend - last_spend", m).alias(f"{m}_change")
                for m in ("growth", "shrink")
            ),
            sum_movements("last_spend", "growth", "shrink").alias("retained"),
            sum_movements("spend", "unnamed").alias("unnamed"),
        )
        # Lapsed revenue is the previous month's spend by named customers inactive this month.
        .withColumn("lapsed_change", col("retained") - lag_amount("revenue - unnamed"))
        .withColumn("unnamed_change", col("unnamed") - lag_amount("unnamed"))
        .drop("retained", "unnamed")
    )
