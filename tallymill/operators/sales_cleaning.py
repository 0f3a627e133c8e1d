"""Clean the seven raw columns of a point-of-sale export into one valid, typed row per order."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from tallymill.functions.money import round_to_cents
from tallymill.functions.numbers import CURRENCY_SIGNS, parse_price, parse_quantity
from tallymill.functions.similarity import SIMILARITY_CUTOFF
from tallymill.functions.text import clean_text
from tallymill.operators.dates import EXPECTED_YEARS, parse_date_windowed
from tallymill.operators.dedup import keep_first
from tallymill.operators.freeform_dates import with_freeform_day
from tallymill.operators.rows import (
    with_pushdown_barrier,
    drop_incomplete,
    filter_positive,
    require_columns,
)
from tallymill.operators.standardize import (
    PRODUCT_RULES,
    REGIONS,
    ProductRule,
    standardize_product,
    standardize_region,
)
from tallymill.schemas import RECEIVED_AT, SALES_COLUMNS, SALES_HEADERS, SALES_TYPES

CLEANED_TYPES = SALES_TYPES | {"price": "double", "total": "double"}
OUTPUT_ORDER = ("order_date", "order_id")

# Columns that must be non-null in a valid row. The reported total is not validated.
REQUIRED_VALUES = ("order_id", "order_date", "product", "region", "quantity", "price")
POSITIVE_VALUES = ("quantity", "price")

# Rejection reasons for parsed rows, with their SQL conditions. The first match takes precedence.
INVALID_REASONS = {
    "no_order_id": "order_id IS NULL",
    "bad_date": "order_date IS NULL",
    "bad_product": "product IS NULL",
    "bad_region": "region IS NULL",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "bad_price": "price IS NULL OR price <= 0",
}


@dataclass(frozen=True)
class CleaningRules:
    """Business-specific settings for cleaning sales data.

    ``freeform_dates`` enables parsing of dates such as ``Monday 9th June 2025`` or ``yesterday``.
    """

    regions: Sequence[str] = REGIONS
    products: Sequence[ProductRule] = PRODUCT_RULES
    similarity_cutoff: float = SIMILARITY_CUTOFF
    expected_years: tuple[int, int] = EXPECTED_YEARS
    currency_signs: Sequence[str] = CURRENCY_SIGNS
    freeform_dates: bool = False

    @classmethod
    def from_json(cls, text: str) -> "CleaningRules":
        """Load rules from a JSON object with any of these fields; products are nested objects."""
        config = json.loads(text)
        if "products" in config:
            config["products"] = [ProductRule(**rule) for rule in config["products"]]
        return cls(**config)


DEFAULT_RULES = CleaningRules()


def clean_sales(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    position: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first valid row of each order, with typed columns and a recomputed total.

    The ``position`` columns define the row order. The ``within`` columns split the input into
    groups, such as files, that are deduplicated independently. Both sets are kept in the output.
    """
    columns = [*within, *position, *SALES_COLUMNS]
    anchor_columns = (
        [RECEIVED_AT] if RECEIVED_AT in set(raw_df.columns) - set(columns) else []
    )
    valid_df = get_valid_sales(
        require_columns(raw_df, columns + anchor_columns), rules
    ).select(*columns)
    return keep_first(valid_df, [*within, "order_id"], position)


def get_first_per_order(valid_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``order_id`` and ``columns`` from the first valid row of each order.

    For a few numeric or date columns this is faster than deduplicating whole rows, as it avoids
    a sort.
    """
    first_values = (min_by(name, "row_id").alias(name) for name in columns)
    return valid_df.groupBy("order_id").agg(*first_values)


def get_valid_sales(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse raw sales and return all valid rows, without deduplicating orders."""
    return filter_valid_sales(parse_sales(raw_df, rules))


def filter_valid_sales(parsed_df: DataFrame) -> DataFrame:
    """Keep complete :func:`parse_sales` rows with positive quantity and price; recompute totals."""
    complete_df = drop_incomplete(parsed_df, REQUIRED_VALUES)
    return recompute_total(filter_positive(complete_df, POSITIVE_VALUES))


def parse_sales(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse every sales column except ``total``, keeping all rows and columns.

    Unparseable values become null.
    """
    date_parser = with_freeform_day if rules.freeform_dates else parse_date_windowed
    df = date_parser(raw_df, "order_date", expected_years=rules.expected_years)
    df = standardize_product(df, "product", rules.products, rules.similarity_cutoff)
    df = standardize_region(df.drop("matched_by"), "region", rules.regions)
    parsed_columns = {
        "order_id": clean_text("order_id"),
        "quantity": parse_quantity("quantity"),
        "price": parse_price("price", rules.currency_signs),
    }
    return with_pushdown_barrier(df.withColumns(parsed_columns), REQUIRED_VALUES)


def recompute_total(parsed_df: DataFrame) -> DataFrame:
    """Set ``total`` to quantity times the unrounded price, then round price and total to cents."""
    total = col("quantity") * col("price")
    return parsed_df.withColumns(
        {"price": round_to_cents(col("price")), "total": round_to_cents(total)}
    )


def invalid_reason() -> Column:
    """Return the rejection reason for a :func:`parse_sales` row, or null if it is valid."""
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in INVALID_REASONS.items()
    )
    return expr(f"CASE {branches} END")


def sort_cleaned_sales(cleaned_df: DataFrame) -> DataFrame:
    """Sort by date, then lexicographically by order ID, so ``SO-10`` comes before ``SO-9``."""
    return cleaned_df.orderBy(*OUTPUT_ORDER)


def preview(cleaned_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` orders in output order, with ``line_no``, avoiding a full sort."""
    other_columns = [name for name in SALES_COLUMNS if name not in OUTPUT_ORDER]
    sorted_rows = sort_array(collect_list(struct(*OUTPUT_ORDER, *other_columns)))
    return (
        sort_cleaned_sales(cleaned_df)
        .limit(count)
        .agg(sorted_rows.alias("lines"))
        .select(posexplode("lines"))
        .selectExpr("pos + 1 AS line_no", *(f"col.{name}" for name in SALES_COLUMNS))
    )


def format_clean_output(cleaned_df: DataFrame) -> DataFrame:
    """Format cleaned rows for export, with CSV headers, ISO dates and two-decimal amounts."""
    formatted_columns = {
        name: coalesce(
            col(name).try_cast("decimal(38,2)").cast("string"), col(name).cast("string")
        )
        for name in ("price", "total")
    }
    formatted_columns["order_date"] = col("order_date").cast("string")
    return cleaned_df.withColumns(formatted_columns).withColumnsRenamed(SALES_HEADERS)
