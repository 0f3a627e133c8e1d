"""Clean raw sales and transactions, and write the result."""

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, regexp_extract

from tallymill.analytics.cleaning_audits import rejected_sales_rows
from tallymill.jobs.inputs import Source, sales_headings, sales_rows, text_rows
from tallymill.operators.sales_cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_sales,
    format_clean_output,
    sort_cleaned_sales,
)
from tallymill.operators.transaction_cleaning import clean_transactions
from tallymill.schemas import SALES_COLUMNS, TRANSACTION_HEADERS
from tallymill.sources.binary_files import list_input_files
from tallymill.sources.csv_files import read_written_csv, write_csv
from tallymill.sources.csv_folder import read_csv_folder
from tallymill.sources.csv_text import parse_csv_texts
from tallymill.sources.stored_table import publish
from tallymill.workspace import temporary_tables

PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanResult:
    """The output rows and row count of a cleaning job."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class CleanExportResult(CleanResult):
    """A cleaning result with a preview of the first output rows."""

    preview: list[Row]


@dataclass(frozen=True)
class CleanFilesResult(CleanResult):
    """A cleaning result with the rejected files and their rejection reasons."""

    refused: DataFrame


def clean_sales_export(
    spark: SparkSession,
    source: Source,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleanExportResult:
    """Clean a sales export and write it as CSV, sorted by date and order ID across part files."""
    with temporary_tables():
        raw_df, position_cols = sales_rows(spark, source, rules.freeform_dates)
        cleaned_df = clean_sales(raw_df, rules, position=position_cols).select(
            *SALES_COLUMNS
        )
        result = _write_cleaned_csv(sort_cleaned_sales(cleaned_df), output_path)
    preview = _read_preview_rows(result.rows)
    log.info(
        "first rows:%s", "".join(f"\n  {', '.join(map(str, row))}" for row in preview)
    )
    return CleanExportResult(result.rows, result.row_count, preview)


def clean_sales_files(
    spark: SparkSession,
    source: Source,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleanFilesResult:
    """Clean each CSV file independently, so an invalid file does not fail the job.

    ``source`` is a folder or a DataFrame of ``file_id`` and ``content``. Cleaned rows are written
    to ``output_path/cleaned`` with their file ID and record number. Rejected files are listed in
    ``output_path/refused``.
    """
    with temporary_tables():
        if isinstance(source, DataFrame):
            files = parse_csv_texts(source, sales_headings(rules.freeform_dates))
        else:
            files = read_csv_folder(
                spark, str(source), sales_headings(rules.freeform_dates)
            )
        cleaned_df = clean_sales(
            files.rows, rules, within=["file_id"], position=["record_no"]
        )
        output_df = cleaned_df.select("file_id", "record_no", *SALES_COLUMNS)
        result = _write_cleaned_csv(output_df, f"{output_path}/cleaned")
        write_csv(files.refused, f"{output_path}/refused")
    rejected_df = read_written_csv(
        spark, f"{output_path}/refused", files.refused.schema
    )
    return CleanFilesResult(result.rows, result.row_count, rejected_df)


def quarantine_rejected_rows(
    raw_df: DataFrame, output_path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the rows rejected by cleaning to a table at ``output_path`` and read them back."""
    with temporary_tables():
        return publish(rejected_sales_rows(raw_df, rules), output_path).read()


def clean_transaction_feed(
    spark: SparkSession, source: Source, output_path: str
) -> CleanResult:
    """Clean the transaction feed into a typed table, overwriting any table at ``output_path``."""
    observation = Observation()
    with temporary_tables():
        raw_df, position_cols = text_rows(spark, source, TRANSACTION_HEADERS)
        cleaned_df = clean_transactions(raw_df, position=position_cols)
        table = publish(
            cleaned_df.observe(observation, count("*").alias("rows")), output_path
        )
    result = CleanResult(table.read(), observation.get["rows"])
    log.info("cleaned %d transactions into %s", result.row_count, output_path)
    return result


def _write_cleaned_csv(df: DataFrame, output_path: str) -> CleanResult:
    observation = Observation()
    write_csv(
        format_clean_output(df).observe(observation, count("*").alias("rows")),
        output_path,
    )
    row_count = observation.get["rows"]
    log.info("cleaned %d orders into %s", row_count, output_path)
    return CleanResult(
        read_written_csv(df.sparkSession, output_path, df.schema), row_count
    )


def _read_preview_rows(df: DataFrame) -> list[Row]:
    """Return the first rows of a sorted output, reading only the leading part files."""
    part_number = regexp_extract("file_id", r"/part-(\d+)[^/]*$", 1).cast("int")
    spark, rows = df.sparkSession, []
    # Only the first part file can be empty.
    for (part_path,) in (
        list_input_files(df).orderBy(part_number).take(PREVIEW_ROWS + 1)
    ):
        rows += read_written_csv(spark, unquote(part_path), df.schema).take(
            PREVIEW_ROWS
        )
        if len(rows) >= PREVIEW_ROWS:
            break
    return rows[:PREVIEW_ROWS]
