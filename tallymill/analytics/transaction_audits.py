"""Data quality and revenue recovery audits for the transaction feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, greatest, when

from tallymill.functions.money import (
    money_sum_or_zero,
    revenue_from_components,
    rounded_pct,
)
from tallymill.functions.numbers import parse_strict_number
from tallymill.functions.periods import reporting_month
from tallymill.functions.quoting import literal
from tallymill.functions.text import clean_text
from tallymill.operators.dates import parse_date_dayfirst
from tallymill.operators.defects import corrupt_transactions
from tallymill.operators.rows import with_pushdown_barrier, spread, normalize_cells
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.operators.transaction_cleaning import clean_transactions, recover_revenue
from tallymill.schemas import MONEY_SUM_TYPE

_STANDARD_TIME = literal(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")

# SQL predicate for each defect type, evaluated on the normalized and parsed columns.
_DEFECTS = {
    "missing_ids": "transaction_id IS NULL",
    "blank_names": "customer_full_name IS NULL",
    "odd_times": f"moment IS NULL OR transaction_timestamp NOT RLIKE {_STANDARD_TIME}",
    "odd_case": "(product_name = lower(product_name)) != (product_name = upper(product_name))",
    "padded_countries": "country != customer_country",
    "bad_revenue": "revenue IS NULL",
    "bad_prices": "unit_price IS NULL",
}


def transaction_defect_report(raw: DataFrame) -> DataFrame:
    """Count rows with each defect type by month. Redelivered rows are counted once."""
    text_cols = [
        "transaction_id",
        "transaction_timestamp",
        "customer_full_name",
        "product_name",
    ]
    amounts = {name: parse_strict_number(name) for name in ("revenue", "unit_price")}
    parsed = parse_date_dayfirst(raw, "transaction_timestamp", "moment")
    normalized = normalize_cells(parsed, text_cols).withColumns(
        {**amounts, "country": clean_text("customer_country")}
    )
    flags = [
        expr(f"({predicate}) IS TRUE AS {name}") for name, predicate in _DEFECTS.items()
    ]
    return (
        with_pushdown_barrier(normalized, ["moment"])
        .select("row_id", reporting_month("moment"), *flags)
        .distinct()
        .groupBy("reporting_month")
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in _DEFECTS),
            count_if(greatest(*_DEFECTS)).alias("defective_rows"),
        )
    )


def revenue_recovery_summary(raw: DataFrame) -> DataFrame:
    """Return one row with stated, rebuilt and lost order counts and the revenue recovered."""

    def sum_revenue(source: str) -> Column:
        revenue = when(col("revenue_source") == source, col("revenue"))
        return money_sum_or_zero(revenue).alias(f"{source}_revenue")

    counts = [
        count_if(col("revenue_source") == source).alias(f"{source}_orders")
        for source in ("stated", "rebuilt", "lost")
    ]
    return (
        clean_transactions(raw, ["revenue", "revenue_source"])
        .agg(*counts, sum_revenue("stated"), sum_revenue("rebuilt"))
        .withColumn(
            "recovered_pct", rounded_pct(col("rebuilt_revenue"), col("stated_revenue"))
        )
    )


def find_revenue_mismatches(transactions: DataFrame) -> DataFrame:
    """Find typed transactions whose revenue does not match its components or cannot be verified."""
    return (
        transactions.withColumn(
            "expected_revenue", revenue_from_components().cast(MONEY_SUM_TYPE)
        )
        .withColumn("difference", col("revenue") - col("expected_revenue"))
        .filter("difference IS DISTINCT FROM 0")
        .withColumn("status", expr("if(difference IS NULL, 'incomplete', 'mismatch')"))
        .select("order_id", "status", "revenue", "expected_revenue", "difference")
    )


def simulate_revenue_recovery(
    transactions: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects into known transactions, run revenue recovery and report each outcome.

    The true revenue is passed through in a column that neither corruption nor recovery reads,
    which avoids joining the result back to the source table.
    """
    corrupted = corrupt_transactions(
        transactions.withColumn("true_revenue", col("revenue")), seed=seed
    )
    return recover_revenue(spread(corrupted, "order_id")).selectExpr(
        "order_id",
        "true_revenue",
        "revenue_errored OR revenue_free AS revenue_damaged",
        "price_unknown AS price_damaged",
        "revenue AS cleaned_revenue",
        """CASE WHEN revenue IS NULL THEN 'lost'
                WHEN true_revenue IS NULL THEN 'unverified'
                WHEN NOT (revenue_errored OR revenue_free) THEN 'intact'
                WHEN revenue = true_revenue THEN 'recovered'
                ELSE 'wrong' END AS outcome""",
    )
