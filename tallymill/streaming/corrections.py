"""Upsert correction rows into the sales table as they arrive.

Rows are validated individually, and a batch is never rejected as a whole. Each order takes the
values of its valid row with the highest batch and row id, so a late-arriving older correction has
no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tallymill.analytics.monthly import (
    monthly_revenue_report,
    sort_by_month_desc,
    build_monthly_report,
)
from tallymill.analytics.table_audits import compute_monthly_deltas
from tallymill.jobs.tables import CORRECTION_LINEAGE_COLUMNS
from tallymill.operators.conform import filter_loadable_rows, validate_load_rows
from tallymill.operators.dedup import keep_last
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming.deliveries import start_foreach_batch
from tallymill.workspace import materialize

_INPUT_COLUMNS = ("row_id", "batch_id", *SALES_COLUMNS)
_BATCHES_PER_PARTITION = 8


def get_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of rows rejected by :func:`start_upserts`, with their raw values."""
    column_types = {"row_id": "bigint", "batch_id": "bigint"}
    column_types |= dict.fromkeys(("status", *SALES_COLUMNS), "string")
    return StoredTable(
        spark, path, column_types, "row_id", f"batch_id DIV {_BATCHES_PER_PARTITION}"
    )


def start_upserts(
    corrections_df: DataFrame,
    table: StoredTable,
    quarantine_table: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the sales table in one upsert and quarantine its invalid rows."""

    def upsert_batch(batch_df: DataFrame) -> None:
        validated_df = materialize(batch_df, "delivery")
        invalid_df = validated_df.filter("status != 'ok'")
        quarantine_table.upsert(
            invalid_df.select("row_id", "batch_id", "status", "given.*")
        )
        table.upsert(_compute_changes(validated_df, table))

    input_df = corrections_df.select(
        *_INPUT_COLUMNS, struct(*SALES_COLUMNS).alias("given")
    )
    stream_df = validate_load_rows(input_df).withColumn(
        "given", expr("if(status = 'ok', NULL, given)")
    )
    return start_foreach_batch(
        stream_df, upsert_batch, checkpoint_dir, trigger_interval
    )


def start_restated_report(
    corrections_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the sales table and incrementally update its monthly report.

    The full table is aggregated once, at startup. Each micro-batch then subtracts the totals it
    overwrites and adds its own, and the report is committed together with the rows. Use
    :func:`read_restated_report` to read the report.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        changes_df = _compute_changes(batch_df, table)
        table.upsert(changes_df, monthly_report=_restate_report(table, changes_df))

    table.set_side_tables(monthly_report=monthly_revenue_report(table.read()))
    return start_foreach_batch(
        validate_load_rows(corrections_df.select(*_INPUT_COLUMNS)),
        upsert_batch,
        checkpoint_dir,
        trigger_interval,
    )


def read_restated_report(table: StoredTable) -> DataFrame:
    """Read the latest monthly revenue report written by :func:`start_restated_report`."""
    return sort_by_month_desc(table.side_table("monthly_report"))


def _compute_changes(validated_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return each order's latest valid row in the micro-batch, if newer than any stored row.

    ``before`` holds the order date and total being overwritten. Only orders in the micro-batch
    are looked up.
    """
    valid_df = filter_loadable_rows(validated_df).select(
        "batch_id", "row_id", *SALES_COLUMNS
    )
    latest_df = keep_last(
        valid_df.toDF(*CORRECTION_LINEAGE_COLUMNS, *SALES_COLUMNS),
        ["order_id"],
        CORRECTION_LINEAGE_COLUMNS,
    )
    latest_df = materialize(latest_df, "newest")
    lineage = struct(*CORRECTION_LINEAGE_COLUMNS)
    existing_df = table.matching(latest_df).select(
        "order_id",
        lineage.alias("stored_origin"),
        struct("order_date", "total").alias("before"),
    )
    # Rows that were never corrected have null lineage fields, which sort before any number.
    is_newer = isnull("stored_origin") | (lineage > col("stored_origin"))
    return materialize(
        latest_df.join(existing_df, "order_id", "left").filter(is_newer), "changes"
    )


def _restate_report(table: StoredTable, changes_df: DataFrame) -> DataFrame:
    before_after_df = changes_df.select(
        "before", struct("order_date", "total").alias("after")
    )
    metric_columns = ["total_orders", "current_month_revenue"]
    monthly_df = (
        table.side_table("monthly_report")
        .select("reporting_month", *metric_columns)
        .union(compute_monthly_deltas(before_after_df))
        .groupBy("reporting_month")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    return build_monthly_report(monthly_df.filter("total_orders > 0"))
