"""Revenue by region, product, country and channel. Strings are compared without normalization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, rank, row_number

from tallymill.functions.money import (
    money_sum,
    money_sum_or_zero,
    rounded_pct,
    rounded_ratio,
)
from tallymill.functions.periods import reporting_month
from tallymill.schemas import TRANSACTION_AMOUNT_COLUMNS


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Return order count, revenue, revenue share and rank per region."""
    regions = sales.groupBy("region").agg(
        count("*").alias("total_orders"), money_sum("total").alias("revenue")
    )
    return _with_share_and_rank(regions)


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Return units, revenue, revenue per unit, revenue share and rank per product."""
    products = sales.groupBy("product").agg(
        F.sum("quantity").alias("units"), money_sum("total").alias("revenue")
    )
    revenue_per_unit = rounded_ratio(col("revenue"), col("units"))
    return _with_share_and_rank(
        products.withColumn("revenue_per_unit", revenue_per_unit)
    )


def build_dashboard_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, region and product with all subtotals; null means all values.

    Pre-aggregates to the finest grain so the cube does not expand every order into eight rows.
    """
    preaggregated = sales.groupBy(
        reporting_month("order_date"), "region", "product"
    ).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("total"),
    )
    return (
        preaggregated.cube("reporting_month", "region", "product")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            money_sum("total").alias("revenue"),
        )
        .withColumn(
            "avg_order_value", rounded_ratio(col("revenue"), col("order_count"))
        )
    )


def top_products_by_country(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and month, breaking ties by name."""
    partition_keys = ["customer_country", "reporting_month"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("revenue"), "product_name"
    )
    return (
        transactions.dropna(subset=["customer_country", "product_name", "revenue"])
        .groupBy(
            "customer_country", reporting_month("transaction_timestamp"), "product_name"
        )
        .agg(count("*").alias("order_count"), money_sum("revenue").alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*partition_keys, "place", "product_name", "order_count", "revenue")
    )


def channel_revenue_breakdown(transactions: DataFrame) -> DataFrame:
    """Sum gross sales, discounts, tax and shipping per year, currency, channel and payment method.

    Orders with a null quantity or amount are excluded from the sums, so every component covers
    the same orders.
    """
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("quantity", *TRANSACTION_AMOUNT_COLUMNS)
    )
    amount_exprs = {
        "gross": "unit_price * quantity",
        "discounts": "discount_amount",
        "tax": "tax_amount",
        "shipping": "shipping_amount",
        "revenue": "revenue",
    }
    year = F.year("transaction_timestamp").alias("sales_year")
    return (
        transactions.withColumn("complete", expr(is_complete))
        .groupBy(year, "currency_code", "sales_channel", "payment_method")
        .agg(
            count("*").alias("order_count"),
            count_if("complete").alias("complete_orders"),
            *(
                money_sum_or_zero(expr(f"if(complete, {amount}, NULL)")).alias(name)
                for name, amount in amount_exprs.items()
            ),
        )
        .withColumn("discount_pct", rounded_pct(col("discounts"), col("gross")))
    )


def _with_share_and_rank(aggregated: DataFrame) -> DataFrame:
    """Add revenue share and rank. The unpartitioned window sees one row per region or product."""
    rank_window = Window.orderBy(desc("revenue"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = aggregated.withColumns(
        {
            "whole": F.sum("revenue").over(total_window),
            "revenue_rank": rank().over(rank_window),
        }
    )
    share = rounded_pct(col("revenue"), col("whole"))
    return ranked.select(*aggregated.columns, share.alias("share_pct"), "revenue_rank")
