"""Clean the point-of-sale exports in ``raw_sales``, as a full job or as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallymill.functions import numbers
from tallymill.functions.text import strip_whitespace
from tallymill.jobs.clean import clean_sales_export
from tallymill.operators import dates, freeform_dates, rows, sales_cleaning, standardize
from tallymill.operators.dedup import keep_first
from tallymill.operators.sales_cleaning import POSITIVE_VALUES, REQUIRED_VALUES
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.parquet import read_raw_table, read_table
from tallymill.workspace import create_temp_dir


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one standardized, valid row per order to a sorted CSV and return the rows read back."""
    output_path = f"{create_temp_dir(spark, 'cleaned')}/sales"
    return clean_sales_export(spark, _read_raw_sales(spark, data_dir), output_path).rows


def preview_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows that cleaning would write, as a dry run."""
    return sales_cleaning.preview(_get_cleaned_sales(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required for cleaning, raising an error that lists any missing ones."""
    raw = read_table(spark, data_dir, "raw_sales")
    return rows.require_columns(raw, ["row_id", *SALES_COLUMNS])


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from every sales column and replace nulls with empty strings."""
    trimmed = {
        name: coalesce(strip_whitespace(name), lit("")) for name in SALES_COLUMNS
    }
    return require_columns(spark, data_dir).withColumns(trimmed)


def tidy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every sales column and replace blanks and missing-value tokens with null."""
    return rows.normalize_cells(require_columns(spark, data_dir), SALES_COLUMNS)


def filter_blank_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the order id and drop rows where it is missing."""
    return rows.filter_blank_key(_read_raw_sales(spark, data_dir), "order_id")


def standardize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's region to its standard name, or null if it is not recognized."""
    raw = read_table(spark, data_dir, "raw_sales")
    return standardize.standardize_region(raw.select("row_id", "region"))


def standardize_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's product to its standard name and record the match type (rule or fuzzy)."""
    return standardize.standardize_product(
        _read_raw_sales(spark, data_dir).select("row_id", "product")
    )


def fuzzy_match_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product spellings that match no rule, each with its best fuzzy match, if any."""
    return standardize.find_unmatched_spellings(
        read_table(spark, data_dir, "raw_sales")
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's price as a number."""
    raw = read_table(spark, data_dir, "raw_sales")
    return raw.select("row_id", numbers.parse_price("price").alias("price"))


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's quantity as an integer."""
    raw = read_table(spark, data_dir, "raw_sales")
    return raw.select("row_id", numbers.parse_quantity("quantity").alias("quantity"))


def parse_date_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date, resolving ambiguous values to the expected year range."""
    raw_dates = _read_raw_sales(spark, data_dir).select("row_id", "order_date")
    return dates.parse_date_windowed(raw_dates, "order_date")


def parse_date_freeform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's free-form date, using ``received_at`` as the reference time."""
    raw = read_raw_table(spark, data_dir, "raw_sales")
    raw_dates = raw.selectExpr("row_id", "order_date AS date_text", "received_at")
    return freeform_dates.parse_date_freeform(
        raw_dates, "date_text", "received_at"
    ).drop("received_at")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows and drop those with a missing or unparseable required value."""
    parsed = sales_cleaning.parse_sales(_read_raw_sales(spark, data_dir)).drop("total")
    return rows.drop_incomplete(parsed, REQUIRED_VALUES)


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with a positive quantity and price."""
    return rows.filter_positive(drop_incomplete(spark, data_dir), POSITIVE_VALUES)


def recompute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the total for every valid row, including duplicate orders."""
    return sales_cleaning.recompute_total(filter_positive(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order id, keeping the first raw row even if it is invalid."""
    return keep_first(filter_blank_key(spark, data_dir), ["order_id"], ["row_id"])


def sort_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the cleaned orders by date and order id."""
    return sales_cleaning.sort_cleaned_sales(_get_cleaned_sales(spark, data_dir))


def format_clean_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the cleaned orders with the headers and string values used in the output file."""
    return sales_cleaning.format_clean_output(_get_cleaned_sales(spark, data_dir))


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_table(spark, data_dir, "raw_sales")
    return rows.require_columns(raw, ["row_id", *SALES_COLUMNS])


def _get_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cleaning.clean_sales(_read_raw_sales(spark, data_dir)).drop("row_id")
