"""Definitions of the stored tables maintained by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallymill.schemas import SALES_TYPES, TRANSACTION_TYPES
from tallymill.sources.stored_table import StoredTable, by_month

# Lineage columns record whether a sales row came from a correction, a daily export, or neither.
CORRECTION_LINEAGE_COLUMNS = ("last_batch_id", "last_row_id")
EXPORT_LINEAGE_COLUMNS = ("export_id",)


def sales_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the typed sales table: one row per order, with lineage columns."""
    lineage_types = dict.fromkeys(
        CORRECTION_LINEAGE_COLUMNS + EXPORT_LINEAGE_COLUMNS, "bigint"
    )
    return StoredTable(
        spark, path, SALES_TYPES | lineage_types, "order_id", by_month("order_date")
    )


def transaction_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the typed transaction table: one row per order."""
    partitioning = by_month("transaction_timestamp")
    return StoredTable(spark, path, TRANSACTION_TYPES, "order_id", partitioning)


def filter_newer_than_stored(
    orders: DataFrame, table: StoredTable, lineage_cols: Sequence[str], oldest: int
) -> DataFrame:
    """Return the orders that are newer than any stored version, compared by ``lineage_cols``.

    ``oldest`` is the minimum value of the first lineage column in ``orders``. Older stored rows
    cannot supersede these orders, so their files are skipped using Parquet statistics. When loads
    arrive in order, almost none of the table is scanned.
    """
    stored_versions = (
        table.read()
        .filter(col(lineage_cols[0]) >= oldest)
        .select(
            col("order_id").alias("rival_id"),
            struct(*lineage_cols).alias("rival_origin"),
        )
    )
    is_same_order = col("order_id") == col("rival_id")
    is_stale = struct(*lineage_cols) <= col("rival_origin")
    return orders.join(stored_versions, is_same_order & is_stale, "left_anti")
