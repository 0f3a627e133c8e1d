"""Clean the raw transaction feed into one typed row per order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lower

from tallymill.functions.money import revenue_from_components, to_money
from tallymill.functions.numbers import to_exact_int, parse_strict_number
from tallymill.operators.dates import parse_date_dayfirst
from tallymill.operators.dedup import keep_first
from tallymill.operators.rows import (
    with_pushdown_barrier,
    drop_incomplete,
    require_columns,
    normalize_cells,
)
from tallymill.operators.running import with_running_aggregates
from tallymill.schemas import (
    TRANSACTION_AMOUNT_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TEXT_COLUMNS,
    TRANSACTION_TYPES,
)
from tallymill.workspace import materialize

CLEANED_COLUMNS = (*TRANSACTION_COLUMNS, "revenue_source")

_REQUIRED_VALUES = ("order_id", "transaction_timestamp")


def clean_transactions(
    raw: DataFrame,
    columns: Sequence[str] = CLEANED_COLUMNS,
    position: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Parse transactions, recover missing revenue and deduplicate by order id.

    Keeps each order's first row with a valid timestamp, ordered by the ``position`` columns.
    Product names are lowercased. Only the requested ``columns`` are parsed and shuffled.
    """
    input_df = require_columns(raw, [*position, *TRANSACTION_COLUMNS])
    df = _with_parsed_numbers(parse_date_dayfirst(input_df, "transaction_timestamp"))
    df = with_pushdown_barrier(
        normalize_cells(df, TRANSACTION_TEXT_COLUMNS), _REQUIRED_VALUES
    )
    df = _with_revenue(drop_incomplete(df, _REQUIRED_VALUES))
    df = df.withColumn("product_name", lower("product_name"))
    projected = df.select(*dict.fromkeys(["order_id", *position, *columns]))
    return keep_first(projected, ["order_id"], position).select(*columns)


def recover_revenue(raw: DataFrame) -> DataFrame:
    """Parse the quantity and amounts, and recompute unparseable revenue from its components.

    Adds ``revenue_source``, which is ``'stated'``, ``'rebuilt'`` or ``'lost'``. No row is dropped.
    """
    return _with_revenue(with_pushdown_barrier(_with_parsed_numbers(raw), ["revenue"]))


def repair_unit_prices(raw: DataFrame) -> DataFrame:
    """Return a forward-filled unit price for each cleaned order that is missing one.

    The price comes from the latest priced order with the same product and currency at or before
    the order's timestamp. Ties are broken by the highest order id. ``unit_price`` and
    ``donor_order_id`` are null if there is no such order.
    """
    partition_keys = ["product_name", "currency_code"]
    cleaned = clean_transactions(
        raw, [*_REQUIRED_VALUES, *partition_keys, "unit_price"]
    )
    orders = materialize(cleaned, "orders").withColumn("unpriced", isnull("unit_price"))
    price_candidate = expr(
        """if(unpriced OR product_name IS NULL OR currency_code IS NULL,
              NULL,
              struct(transaction_timestamp, order_id, unit_price))"""
    )
    # Sort unpriced orders after priced ones so they can use a price with the same timestamp.
    sort_keys = ["transaction_timestamp", "unpriced", "order_id"]
    return (
        with_running_aggregates(
            orders, partition_keys, sort_keys, maxima_before={"donor": price_candidate}
        )
        .filter("unpriced")
        .selectExpr("order_id", "donor.unit_price", "donor.order_id AS donor_order_id")
    )


def _with_parsed_numbers(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            name: parse_strict_number(name)
            for name in ("quantity", *TRANSACTION_AMOUNT_COLUMNS)
        }
    )


def _with_revenue(df: DataFrame) -> DataFrame:
    typed_columns = {name: to_money(name) for name in TRANSACTION_AMOUNT_COLUMNS}
    typed_columns["quantity"] = to_exact_int("quantity")
    source_sql = """CASE WHEN revenue IS NOT NULL THEN 'stated'
                     WHEN _rebuilt IS NOT NULL THEN 'rebuilt' ELSE 'lost' END"""
    revenue_columns = {
        "revenue": coalesce("revenue", "_rebuilt"),
        "revenue_source": expr(source_sql),
    }
    return (
        df.withColumns(typed_columns)
        .withColumn(
            "_rebuilt", revenue_from_components().try_cast(TRANSACTION_TYPES["revenue"])
        )
        .withColumns(revenue_columns)
        .drop("_rebuilt")
    )
