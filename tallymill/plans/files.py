"""Plans for CSV (``sales_files``) and Excel (``revenue_workbooks``) ingestion, and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import clean
from tallymill.jobs.end_to_end import run_workbooks
from tallymill.jobs.tables import transaction_table
from tallymill.schemas import SALES_COLUMNS, SALES_HEADERS
from tallymill.sources.csv_files import read_written_csv, write_csv
from tallymill.sources.csv_text import CsvFiles, infer_column_types, parse_csv_texts
from tallymill.sources.parquet import read_file_table, read_raw_table, read_table
from tallymill.sources.sheets import parse_sheets
from tallymill.sources.workbooks import parse_workbooks
from tallymill.workspace import create_temp_dir


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as missing, empty, malformed, missing columns or valid."""
    return _read_sales_files(spark, data_dir).checks


def scan_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven sales columns from all valid files as strings."""
    return _read_sales_files(spark, data_dir).rows


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each sales column in each valid file."""
    return infer_column_types(_read_sales_files(spark, data_dir), SALES_HEADERS)


def clean_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the orders in each valid file, write them to CSV and read them back."""
    files_df = read_table(spark, data_dir, "sales_files")
    return clean.clean_sales_files(
        spark, files_df, str(create_temp_dir(spark, "branches"))
    ).rows


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sales to CSV and read them back."""
    raw_df = read_raw_table(spark, data_dir, "raw_sales").select(
        "row_id", *SALES_COLUMNS
    )
    output_path = f"{create_temp_dir(spark, 'export')}/raw_sales"
    write_csv(raw_df, output_path)
    return read_written_csv(spark, output_path, raw_df.schema)


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed transactions from the first sheet of each valid workbook."""
    return parse_workbooks(read_file_table(spark, data_dir, "revenue_workbooks")).rows


def import_any_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty cells of each workbook's first sheet as strings, with their headers."""
    return parse_sheets(read_file_table(spark, data_dir, "revenue_workbooks")).cells


def workbooks_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into a new transaction table and report its monthly revenue."""
    table = transaction_table(spark, str(create_temp_dir(spark, "transactions")))
    return run_workbooks(
        spark, read_file_table(spark, data_dir, "revenue_workbooks"), table
    ).report


def _read_sales_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return parse_csv_texts(read_table(spark, data_dir, "sales_files"), SALES_HEADERS)
