"""Generate a reproducible messy CSV from clean workbooks for testing data cleaning."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.inputs import Source, workbooks
from tallymill.operators.defects import corrupt_transactions
from tallymill.operators.sampling import (
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_SEED,
    sample_exact_n,
)
from tallymill.schemas import TRANSACTION_COLUMNS
from tallymill.sources.csv_files import write_csv
from tallymill.workspace import materialize, materialized

_ROW_KEY = ("workbook_id", "row_no")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MessySample:
    """The corrupted rows with their source workbook and row number, and the CSV's shape."""

    rows: DataFrame
    row_count: int
    column_count: int


def make_messy_sample(
    spark: SparkSession,
    source: Source,
    output: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> MessySample:
    """Sample ``size`` workbook rows, inject defects, and write them as CSV to ``output``."""
    with materialized(workbooks(spark, source).rows, "workbooks") as rows:
        sample = materialize(sample_exact_n(rows, _ROW_KEY, size, seed), "sample")
    row_count = sample.count()
    if row_count < size:
        log.warning(
            "asked for %d rows, but the workbooks have only %d", size, row_count
        )
    corrupted = corrupt_transactions(sample, _ROW_KEY, seed, out_of=size).select(
        *sample.columns
    )
    write_csv(corrupted.select(*TRANSACTION_COLUMNS), output)
    log.info(
        "wrote %d rows of %d columns to %s", row_count, len(TRANSACTION_COLUMNS), output
    )
    return MessySample(corrupted, row_count, len(TRANSACTION_COLUMNS))
