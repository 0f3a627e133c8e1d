"""Clean streaming sales exports and monitor their invalid row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.money import unrounded_pct
from tallymill.operators.dedup import keep_first
from tallymill.operators.rows import require_columns
from tallymill.operators.sales_cleaning import (
    CLEANED_TYPES,
    DEFAULT_RULES,
    INVALID_REASONS,
    CleaningRules,
    invalid_reason,
    parse_sales,
    get_valid_sales,
)
from tallymill.sources.stored_table import StoredTable, by_month
from tallymill.streaming.deliveries import (
    start_foreach_batch,
    start_aggregate_foreach_batch,
)
from tallymill.workspace import materialize

_COUNT_COLUMNS = ("rows_read", *INVALID_REASONS)


def get_cleaned_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`start_cleaning`, holding each order's first valid row."""
    column_types = CLEANED_TYPES | {"row_id": "bigint"}
    return StoredTable(spark, path, column_types, "order_id", by_month("order_date"))


def get_reject_counts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`start_reject_monitor`."""
    column_types = {
        "window_start": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "invalid_pct": "double",
    }
    return StoredTable(spark, path, column_types)


def start_cleaning(
    raw_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert each micro-batch's cleaned orders into the table from :func:`get_cleaned_table`.

    Deduplication keeps the lowest ``row_id`` per order, so arrival order does not matter.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        deduped_df = materialize(
            keep_first(batch_df, ["order_id"], ["row_id"]), "delivery"
        )
        existing_df = table.matching(deduped_df).selectExpr(
            "order_id", "row_id AS stored_row_id"
        )
        joined_df = deduped_df.join(existing_df, "order_id", "left")
        changes_df = joined_df.filter("stored_row_id IS NULL OR row_id < stored_row_id")
        table.upsert(materialize(changes_df, "changes"))

    valid_df = get_valid_sales(require_columns(raw_df, list(table.types)), rules)
    return start_foreach_batch(valid_df, upsert_batch, checkpoint_dir, trigger_interval)


def start_reject_monitor(
    raw_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    window_days: int = 7,
) -> StreamingQuery:
    """Count invalid rows by reason over sliding windows that start at each midnight.

    Results are written to the table from :func:`get_reject_counts_table`. The streaming state is
    one row per day of ``received_at``. Windows are rolled up from those daily counts, so each raw
    row is aggregated once rather than once per window.
    """
    daily_counts_df = (
        parse_sales(raw_df, rules)
        .select(to_date("received_at").alias("day"), invalid_reason().alias("reason"))
        .groupBy("day")
        .agg(
            count("*").alias("rows_read"),
            *(
                expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in INVALID_REASONS
            ),
        )
    )

    def write_window_counts(batch_df: DataFrame) -> None:
        window_starts_sql = (
            f"explode(transform(sequence(0, {window_days - 1}), back -> day - back))"
        )
        invalid_count = expr(" + ".join(INVALID_REASONS))
        table.replace(
            batch_df.selectExpr("*", f"{window_starts_sql} AS window_start")
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("invalid_pct", unrounded_pct(invalid_count, col("rows_read")))
        )

    return start_aggregate_foreach_batch(
        daily_counts_df, write_window_counts, checkpoint_dir, trigger_interval
    )
