"""Audits of the typed sales table and of the changes from pending or applied loads."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from tallymill.functions.money import money_sum
from tallymill.functions.periods import reporting_month
from tallymill.functions.text import clean_text
from tallymill.operators.conform import filter_loadable_rows, validate_load_rows
from tallymill.operators.joins import lookup_join, salted_join
from tallymill.operators.running import exact_quantiles
from tallymill.schemas import SALES_VALUE_COLUMNS
from tallymill.workspace import materialize

_MEDIAN_QUANTILE = Fraction(1, 2)


def find_price_outliers(sales: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find orders priced more than ``mad_threshold`` MADs from their product's monthly median.

    The median and the median absolute deviation (MAD) are exact, computed from a price histogram.
    """
    group_keys = ["product", "reporting_month"]
    orders = sales.select("order_id", "product", reporting_month("order_date"), "price")
    price_counts = materialize(orders.groupBy(*group_keys, "price").count(), "prices")
    medians = exact_quantiles(
        price_counts, group_keys, ["price"], {"median_price": _MEDIAN_QUANTILE}
    )
    abs_deviation = expr("cast(abs(price - median_price) AS decimal(14,2))")
    deviations = lookup_join(price_counts, medians, group_keys).withColumn(
        "distance", abs_deviation
    )
    price_stats = exact_quantiles(
        materialize(deviations, "distances"),
        [*group_keys, "median_price"],
        ["distance", "price"],
        {"median_deviation": _MEDIAN_QUANTILE},
    )
    return (
        lookup_join(orders, price_stats, group_keys)
        .filter(abs_deviation > mad_threshold * col("median_deviation"))
        .select("order_id", "product", "price", "median_price", "median_deviation")
    )


def compute_upsert_changes(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Preview upserting a load file into ``sales``, evaluating each valid row independently."""
    valid = filter_loadable_rows(validate_load_rows(raw))
    load_ids = raw.select(clean_text("order_id").alias("order_id"))
    stored = sales.select("order_id", struct(*SALES_VALUE_COLUMNS).alias("stored"))
    diff_sql = ", ".join(
        f"if({name} != stored.{name}, '{name}', NULL)" for name in SALES_VALUE_COLUMNS
    )
    return (
        salted_join(valid, stored, ["order_id"], "left", row_keys=load_ids)
        .withColumn("changed_columns", expr(f"nullif(concat_ws(',', {diff_sql}), '')"))
        .selectExpr(
            "row_id",
            "order_id",
            """CASE WHEN stored IS NULL THEN 'insert'
                    WHEN changed_columns IS NULL THEN 'unchanged'
                    ELSE 'update' END AS change_type""",
            "changed_columns",
            "cast(total - coalesce(stored.total, 0) AS decimal(15,2)) AS revenue_change",
        )
    )


def order_version_history(corrections: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected order, with validity ranges by batch id.

    ``corrections`` holds the typed rows of accepted batches. Unchanged rows do not create a new
    version, and the original row in ``sales`` has a null ``from_batch_id``.
    """
    history_window = _order_history_window()
    return (
        _build_state_transitions(corrections, sales, SALES_VALUE_COLUMNS)
        .filter("after IS DISTINCT FROM before")
        .select(
            "order_id",
            row_number().over(history_window).alias("version_no"),
            "after.*",
            col("batch_id").alias("from_batch_id"),
            lead("batch_id").over(history_window).alias("to_batch_id"),
        )
    )


def monthly_restatements(
    corrections: DataFrame, sales: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return each month's initial totals (null batch) and totals after each batch that changes them.

    ``baseline`` is the initial ``monthly_revenue``. Only corrected orders are used from ``sales``.
    """
    transitions = _build_state_transitions(
        corrections, sales, ["order_date", "total"]
    ).filter("batch_id IS NOT NULL")
    initial_deltas = baseline.selectExpr(
        "reporting_month",
        "total_orders AS orders_change",
        "current_month_revenue AS revenue_change",
    )
    running_window = Window.partitionBy("reporting_month").orderBy("batch_id")
    return (
        compute_monthly_deltas(transitions, ["batch_id"])
        .unionByName(initial_deltas, allowMissingColumns=True)
        .select(
            "batch_id",
            "reporting_month",
            "orders_change",
            F.sum("orders_change").over(running_window).alias("orders_after"),
            "revenue_change",
            F.sum("revenue_change").over(running_window).alias("revenue_after"),
        )
    )


def compute_monthly_deltas(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the net ``orders_change`` and ``revenue_change`` per month affected by ``changes``.

    Each change has ``before`` (null for an insert) and ``after`` structs with ``order_date`` and
    ``total``. The order is subtracted from the ``before`` month and added to the ``after`` month.
    """
    deltas = changes.selectExpr(
        *keys,
        """stack(2, after.order_date, 1, after.total, before.order_date, -1, -before.total)
           AS (order_date, orders, total)""",
    )
    return (
        deltas.filter("order_date IS NOT NULL")
        .groupBy(*keys, reporting_month("order_date"))
        .agg(
            F.sum("orders").alias("orders_change"),
            money_sum("total").alias("revenue_change"),
        )
        .filter("orders_change != 0 OR revenue_change != 0")
    )


def _order_history_window() -> WindowSpec:
    """Return a per-order window, bounded by batch count as orders are unique per accepted batch."""
    return Window.partitionBy("order_id").orderBy("batch_id")


def _build_state_transitions(
    corrections: DataFrame, sales: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Pair each state of a corrected order (``after``) with its previous state (``before``)."""
    originals = sales.select("order_id", *value_cols).join(
        corrections, "order_id", "left_semi"
    )
    return (
        corrections.unionByName(originals, allowMissingColumns=True)
        .select("order_id", "batch_id", struct(*value_cols).alias("after"))
        .withColumn("before", lag("after").over(_order_history_window()))
    )
