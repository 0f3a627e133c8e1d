"""Recover orders rejected during cleaning and write them as a load file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.jobs.inputs import Source
from tallymill.operators.sales_cleaning import (
    CLEANED_TYPES,
    DEFAULT_RULES,
    CleaningRules,
    format_clean_output,
)
from tallymill.operators.salvage import salvage_orders
from tallymill.schemas import SALES_COLUMNS, to_ddl
from tallymill.sources.binary_files import require_path
from tallymill.sources.csv_files import read_written_csv, write_csv
from tallymill.sources.stored_table import StoredTable
from tallymill.workspace import temporary_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalvageResult:
    """The recovered orders with their repairs, plus the order count and total revenue."""

    rows: DataFrame
    order_count: int
    revenue: float


def salvage_sales(
    spark: SparkSession,
    rejected: Source,
    cleaned: Source,
    labels: DataFrame,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> SalvageResult:
    """Repair rejected rows for orders missing from the cleaned data and write them as a load file.

    ``rejected`` is a DataFrame or the quarantine path; ``cleaned`` is a DataFrame or a CSV path.
    """
    if not isinstance(rejected, DataFrame):
        rejected = StoredTable.open(spark, rejected).read()
    if not isinstance(cleaned, DataFrame):
        require_path(spark, cleaned)
        cleaned = read_written_csv(spark, cleaned, to_ddl(CLEANED_TYPES))
    with temporary_tables() as persist:
        salvaged = persist(salvage_orders(rejected, cleaned, labels, rules), "salvaged")
    write_csv(format_clean_output(salvaged.select(*SALES_COLUMNS)), output)
    order_count, revenue = salvaged.agg(count("*"), F.round(F.sum("total"), 2)).first()
    log.info("won back %d orders worth %.2f into %s", order_count, revenue or 0, output)
    return SalvageResult(salvaged, order_count, revenue or 0.0)
