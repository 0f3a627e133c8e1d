"""Schemas for sales orders and payment transactions."""

from collections.abc import Mapping

# The seven order columns, mapped to their CSV headers.
SALES_HEADERS = {
    "order_id": "Order_ID",
    "order_date": "Date",
    "product": "Product",
    "region": "Region",
    "quantity": "Quantity",
    "price": "Price",
    "total": "Total",
}
SALES_COLUMNS = tuple(SALES_HEADERS)
SALES_VALUE_COLUMNS = SALES_COLUMNS[1:]

# The time an order was received, used to resolve relative dates such as "yesterday". This column
# is optional and defaults to null when missing from the input.
RECEIVED_AT = "received_at"
OPTIONAL_HEADERS = {RECEIVED_AT: RECEIVED_AT}

# Schema of the sales table, keyed by order_id.
SALES_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "product": "string",
    "region": "string",
    "quantity": "int",
    "price": "decimal(12,2)",
    "total": "decimal(14,2)",
}

# Maximum lengths of the sales table's string columns, in code points.
SALES_MAX_LENGTHS = {"order_id": 32, "product": 20, "region": 10}

# Schema of the transaction table, keyed by order_id. File headers use the same names.
TRANSACTION_TYPES = {
    "transaction_id": "string",
    "transaction_timestamp": "timestamp_ntz",
    "order_id": "string",
    "customer_full_name": "string",
    "customer_country": "string",
    "product_name": "string",
    "sales_channel": "string",
    "payment_method": "string",
    "currency_code": "string",
    "unit_price": "decimal(14,2)",
    "quantity": "int",
    "discount_amount": "decimal(14,2)",
    "tax_amount": "decimal(14,2)",
    "shipping_amount": "decimal(14,2)",
    "revenue": "decimal(14,2)",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TRANSACTION_HEADERS = {name: name for name in TRANSACTION_TYPES}
TRANSACTION_TEXT_COLUMNS = tuple(
    name for name, dtype in TRANSACTION_TYPES.items() if dtype == "string"
)
TRANSACTION_AMOUNT_COLUMNS = tuple(
    name for name, dtype in TRANSACTION_TYPES.items() if "decimal" in dtype
)

# Use maximum precision to avoid overflow when summing amounts.
MONEY_SUM_TYPE = "decimal(38,2)"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
