"""Incrementally update monthly totals from correction files, without re-aggregating the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.analytics.monthly import monthly_revenue
from tallymill.analytics.table_audits import monthly_restatements
from tallymill.operators.conform import get_accepted_corrections
from tallymill.operators.dedup import keep_last, upsert_unchecked
from tallymill.schemas import SALES_TYPES
from tallymill.sources.stored_table import StoredTable, by_month
from tallymill.workspace import materialize, temporary_tables

_ORDER_COLUMNS = ("order_id", "order_date", "total")


def restate_monthly_totals(
    corrections: DataFrame, sales: DataFrame, output: str
) -> DataFrame:
    """Store the corrected monthly totals of ``sales`` and return the restatements per batch.

    ``output`` persists the totals and corrected orders between runs, so every run must use the same
    ``sales``. Later runs validate only new batches and look up only the affected orders. A new
    batch that precedes an already processed one triggers a full recompute.
    """
    table = _corrected_orders_table(sales.sparkSession, output)
    with temporary_tables():
        batches = materialize(corrections.select("batch_id").distinct(), "batches")
        processed = table.side_table("batches")
        if processed is not None:
            first_new_id = batches.subtract(processed).agg(F.min("batch_id")).first()[0]
            if first_new_id is None:
                return table.side_table("restatements")
        if (
            processed is not None
            and processed.filter(col("batch_id") > first_new_id).isEmpty()
        ):
            _apply_incremental_batches(
                table,
                corrections.filter(col("batch_id") >= first_new_id),
                sales,
                batches,
            )
        else:
            accepted = materialize(get_accepted_corrections(corrections), "accepted")
            side_tables = _compute_restatements(accepted, sales, monthly_revenue(sales))
            table.replace(
                _get_latest_corrections(accepted), **side_tables, batches=batches
            )
    return table.side_table("restatements")


def monthly_totals(spark: SparkSession, output: str) -> DataFrame | None:
    """Return the monthly order counts and revenue last stored by :func:`restate_monthly_totals`."""
    return _corrected_orders_table(spark, output).side_table("totals")


def _corrected_orders_table(spark: SparkSession, output: str) -> StoredTable:
    types = {name: SALES_TYPES[name] for name in _ORDER_COLUMNS}
    return StoredTable(spark, output, types, "order_id", by_month("order_date"))


def _apply_incremental_batches(
    table: StoredTable, corrections: DataFrame, sales: DataFrame, batches: DataFrame
) -> None:
    accepted = materialize(get_accepted_corrections(corrections), "accepted")
    latest = materialize(_get_latest_corrections(accepted), "latest")
    original_orders = sales.select(*_ORDER_COLUMNS).join(
        latest, "order_id", "left_semi"
    )
    prior_orders = upsert_unchecked(
        original_orders, table.matching(latest), ["order_id"]
    )
    restated = _compute_restatements(accepted, prior_orders, table.side_table("totals"))
    table.upsert(
        latest,
        totals=restated["totals"],
        restatements=table.side_table("restatements").union(restated["restatements"]),
        batches=table.side_table("batches").union(batches).distinct(),
    )


def _get_latest_corrections(accepted: DataFrame) -> DataFrame:
    return keep_last(
        accepted.select(*_ORDER_COLUMNS, "batch_id"), ["order_id"], ["batch_id"]
    )


def _compute_restatements(
    accepted: DataFrame, prior_orders: DataFrame, prior_totals: DataFrame
) -> dict[str, DataFrame]:
    deltas = materialize(
        monthly_restatements(accepted, prior_orders, prior_totals), "restatements"
    )
    totals = deltas.groupBy("reporting_month").agg(
        F.sum("orders_change").alias("total_orders"),
        F.sum("revenue_change").alias("current_month_revenue"),
    )
    return {
        "totals": totals.filter("total_orders > 0"),
        "restatements": deltas.filter("batch_id IS NOT NULL"),
    }
