"""Impute revenue for orders that are missing both revenue and price.

For an order with stated revenue, the merchandise value is revenue plus discount, minus tax and
shipping. The model is the merchandise value per unit across similar orders. As a ratio of exact
sums, it is fitted in one aggregation and is independent of partitioning. It never uses the price.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr

from tallymill.operators.joins import lookup_join
from tallymill.operators.transaction_cleaning import clean_transactions
from tallymill.workspace import materialize, temporary_tables

_INPUT_COLUMNS = (
    "order_id",
    "transaction_timestamp",
    "customer_country",
    "product_name",
    "quantity",
    "discount_amount",
    "tax_amount",
    "shipping_amount",
    "revenue",
    "revenue_source",
)


@dataclass(frozen=True)
class RevenueEstimates:
    """Revenue estimates for orders without stated revenue, and their mean absolute error.

    The error is measured on orders whose revenue was rebuilt from its components, and is None if
    there are no such orders.
    """

    rows: DataFrame
    mean_absolute_error: float | None


def impute_lost_revenue(raw_df: DataFrame) -> RevenueEstimates:
    """Fit on cleaned orders with stated revenue and estimate revenue for all other orders.

    Estimates use the unit revenue for the product and year, falling back to the product across all
    years. If neither applies (e.g. a misspelled product or missing quantity), the order's tax is
    scaled by its country's revenue-to-tax ratio. The final fallback is the mean revenue.
    """
    with temporary_tables() as materialize_result:
        estimates = materialize_result(_estimate_revenue(raw_df), "estimates")
    mae = estimates.selectExpr("avg(abs(estimated_revenue - rebuilt_revenue))").first()[
        0
    ]
    return RevenueEstimates(estimates, mae)


def _estimate_revenue(raw_df: DataFrame) -> DataFrame:
    orders = clean_transactions(raw_df, _INPUT_COLUMNS).selectExpr(
        "* EXCEPT (transaction_timestamp, discount_amount)",
        "year(transaction_timestamp) AS year",
        """coalesce(tax_amount, 0) + coalesce(shipping_amount, 0) - coalesce(discount_amount, 0)
           AS extras""",
    )
    orders = materialize(orders.fillna({"shipping_amount": 0}), "orders")
    stated_df = orders.filter("revenue_source = 'stated'")

    unstated_df = orders.filter("revenue_source != 'stated'")
    unstated_df = lookup_join(
        unstated_df, _compute_unit_revenue(stated_df), ["product_name"], "left"
    )
    unstated_df = lookup_join(
        unstated_df,
        _compute_revenue_to_tax_ratios(stated_df),
        ["customer_country"],
        "left",
    )
    mean_revenue = stated_df.agg(avg("revenue").cast("double")).scalar()
    estimate = coalesce(
        expr("coalesce(worth_by_year[year], worth) * quantity + extras"),
        expr("tax_multiple * nullif(tax_amount, 0) + shipping_amount"),
        mean_revenue,
    )
    return unstated_df.select(
        "order_id",
        "revenue_source",
        col("revenue").alias("rebuilt_revenue"),
        estimate.alias("estimated_revenue"),
    )


def _compute_unit_revenue(stated_df: DataFrame) -> DataFrame:
    """Compute each product's merchandise value per unit, overall (``worth``) and by year."""
    yearly_totals = (
        stated_df.filter("product_name IS NOT NULL AND quantity != 0")
        .groupBy("product_name", "year")
        .agg(
            expr("sum(if(quantity > 0, revenue - extras, extras - revenue)) AS goods"),
            expr("sum(abs(bigint(quantity))) AS units"),
        )
    )
    return yearly_totals.groupBy("product_name").agg(
        expr("double(sum(goods)) / sum(units) AS worth"),
        expr(
            "map_from_entries(collect_list((year, double(goods) / units))) AS worth_by_year"
        ),
    )


def _compute_revenue_to_tax_ratios(stated_df: DataFrame) -> DataFrame:
    """Compute each country's ratio of revenue (excluding shipping) to tax."""
    ratio_sql = (
        "double(sum(abs(revenue - shipping_amount))) / double(sum(abs(tax_amount)))"
    )
    taxed_df = stated_df.filter("tax_amount != 0")
    return taxed_df.groupBy("customer_country").agg(
        expr(ratio_sql).alias("tax_multiple")
    )
