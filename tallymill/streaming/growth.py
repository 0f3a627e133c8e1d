"""Track month-over-month growth as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.analytics.monthly import monthly_transaction_revenue, with_growth
from tallymill.schemas import MONEY_SUM_TYPE
from tallymill.sources.stored_table import StoredTable
from tallymill.streaming.deliveries import start_aggregate_foreach_batch


def get_growth_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`start_growth_report`."""
    metric_columns = (
        "current_month_revenue",
        "previous_month_revenue",
        "mom_growth_pct",
    )
    return StoredTable(
        spark,
        path,
        {"reporting_month": "date", **dict.fromkeys(metric_columns, MONEY_SUM_TYPE)},
    )


def start_growth_report(
    transactions_df: DataFrame,
    table: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain monthly revenue and growth in the table from :func:`get_growth_table`.

    The streaming state is one sum per month. Growth is recomputed for all months on every
    micro-batch, because a late-arriving row also changes the following month's growth.
    """

    def write_report(batch_df: DataFrame) -> None:
        table.replace(with_growth(batch_df))

    monthly_df = monthly_transaction_revenue(transactions_df)
    return start_aggregate_foreach_batch(
        monthly_df, write_report, checkpoint_dir, trigger_interval
    )
