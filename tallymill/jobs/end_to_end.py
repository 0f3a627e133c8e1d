"""End-to-end pipelines from raw input to the monthly report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.analytics.monthly import monthly_revenue_report, build_transaction_report
from tallymill.jobs.clean import clean_sales_export
from tallymill.jobs.inputs import Source, text_rows, workbooks
from tallymill.jobs.load import LoadOutcome, SalesTarget, load_sales
from tallymill.operators.dedup import keep_last
from tallymill.operators.rows import drop_incomplete
from tallymill.operators.sales_cleaning import DEFAULT_RULES, CleaningRules
from tallymill.operators.transaction_cleaning import clean_transactions
from tallymill.schemas import (
    SALES_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_HEADERS,
    to_ddl,
)
from tallymill.sources.csv_files import read_written_csv
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.workbooks import Workbooks
from tallymill.workspace import materialize, temporary_tables


@dataclass(frozen=True)
class SalesRunResult:
    """The report, cleaned row count and load outcome of a sales pipeline run."""

    report: DataFrame
    cleaned_rows: int
    load: LoadOutcome


@dataclass(frozen=True)
class WorkbookRunResult:
    """The report and the rejected workbooks with their rejection reasons."""

    report: DataFrame
    refused: DataFrame


def run_sales(
    spark: SparkSession,
    source: Source,
    cleaned_path: str,
    target: SalesTarget,
    rules: CleaningRules = DEFAULT_RULES,
) -> SalesRunResult:
    """Clean an export to CSV, load it, and report on the table even if the load is rejected."""
    clean_result = clean_sales_export(spark, source, cleaned_path, rules)
    cleaned_df = read_written_csv(
        spark, cleaned_path, to_ddl(dict.fromkeys(SALES_COLUMNS, "string"))
    )
    outcome = load_sales(spark, cleaned_df, target)
    return SalesRunResult(
        monthly_revenue_report(target.read()), clean_result.row_count, outcome
    )


def run_transactions(
    spark: SparkSession, source: Source, table: StoredTable
) -> DataFrame:
    """Clean the feed, upsert it into the transaction table, and report on that table."""
    with temporary_tables():
        raw_df, position_cols = text_rows(spark, source, TRANSACTION_HEADERS)
        table.upsert(
            materialize(
                clean_transactions(raw_df, TRANSACTION_COLUMNS, position_cols), "feed"
            )
        )
    return build_transaction_report(table.read())


def run_workbooks(
    spark: SparkSession, source: Source, table: StoredTable
) -> WorkbookRunResult:
    """Upsert the orders in a set of workbooks into the transaction table, and report on it.

    Orders are deduplicated by ID, keeping the first row from the last workbook that contains the
    order. Invalid workbooks do not fail the run; they are listed in the ``refused_workbooks``
    side table.
    """
    with temporary_tables():
        parsed = Workbooks(materialize(workbooks(spark, source).unpacked, "workbooks"))
        valid_df = drop_incomplete(parsed.rows, ["order_id", "transaction_timestamp"])
        ranked_df = valid_df.withColumn("nearness_to_top", -col("row_no"))
        orders_df = keep_last(
            ranked_df, ["order_id"], ["workbook_id", "nearness_to_top"]
        )
        table.upsert(materialize(orders_df, "orders"), refused_workbooks=parsed.refused)
    return WorkbookRunResult(
        build_transaction_report(table.read()), table.side_table("refused_workbooks")
    )
