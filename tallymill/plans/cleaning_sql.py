"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.cleaning`."""

from tallymill.plans.cells_sql import (
    round_to_cents,
    parsed_dates_cte,
    price,
    product_matching_ctes,
    quantity,
    strip,
    normalize_cell,
)

SALES_COLUMN_NAMES = (
    "order_id",
    "order_date",
    "product",
    "region",
    "quantity",
    "price",
    "total",
)
SALES_COLUMNS_SQL = ", ".join(SALES_COLUMN_NAMES)

_REGION = f"""CASE lower({normalize_cell("region")}) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
    WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' END"""


def cleaning_ctes(
    table: str = "raw_sales", order: str = "order_id", sort_column: str = "row_id"
) -> str:
    """Build the ``parsed``, ``valid`` and ``cleaned`` CTEs, each with the raw row as ``given``."""
    return f"""{parsed_dates_cte(table, "order_date")}, {product_matching_ctes(table)},
    parsed AS (
        SELECT given.* REPLACE (
                   {normalize_cell("order_id")} AS order_id, windowed AS order_date, standard AS product,
                   {_REGION} AS region, {quantity("quantity")} AS quantity,
                   {price("price")} AS price),
               given
        FROM {table} AS given
        LEFT JOIN dates ON order_date = date_cell
        LEFT JOIN products ON product = cell),
    valid AS (
        SELECT * REPLACE ({round_to_cents("price")} AS price, {round_to_cents("quantity * price")} AS total)
        FROM parsed
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product IS NOT NULL
          AND region IS NOT NULL AND quantity > 0 AND price > 0),
    cleaned AS (
        SELECT * FROM valid
        QUALIFY row_number() OVER (PARTITION BY {order} ORDER BY {sort_column}) = 1)"""


CLEAN_SALES = f"WITH {cleaning_ctes()} SELECT {SALES_COLUMNS_SQL} FROM cleaned"

SORT_CLEANED_SALES = f"{CLEAN_SALES} ORDER BY order_date, order_id"

PREVIEW_TOP_N = f"""
    SELECT CAST(row_number() OVER (ORDER BY order_date, order_id) AS INTEGER) AS line_no, *
    FROM ({CLEAN_SALES}) ORDER BY line_no LIMIT 10"""

FORMAT_CLEAN_OUTPUT = f"""
    SELECT order_id AS "Order_ID", strftime(order_date, '%Y-%m-%d') AS "Date",
           product AS "Product", region AS "Region", quantity AS "Quantity",
           CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) AS "Price",
           CAST(CAST(CAST(total AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) AS "Total"
    FROM ({CLEAN_SALES})"""

REQUIRE_COLUMNS = f"SELECT row_id, {SALES_COLUMNS_SQL} FROM raw_sales"

STRIP_TEXT = "SELECT row_id, {} FROM raw_sales".format(
    ", ".join(f"coalesce({strip(name)}, '') AS {name}" for name in SALES_COLUMN_NAMES)
)

TIDY_CELLS = "SELECT row_id, {} FROM raw_sales".format(
    ", ".join(f"{normalize_cell(name)} AS {name}" for name in SALES_COLUMN_NAMES)
)

FILTER_BLANK_KEY = f"""
    SELECT * FROM (SELECT * REPLACE ({normalize_cell("order_id")} AS order_id) FROM ({REQUIRE_COLUMNS}))
    WHERE order_id IS NOT NULL"""

DEDUP_KEEP_FIRST = f"""{FILTER_BLANK_KEY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1"""

STANDARDIZE_REGION = f"SELECT row_id, {_REGION} AS region FROM raw_sales"

STANDARDIZE_PRODUCT = f"""
    WITH {product_matching_ctes("raw_sales")}
    SELECT row_id, standard AS product, matched_by
    FROM raw_sales LEFT JOIN products ON product = cell"""

FUZZY_MATCH_PRODUCT = f"""
    WITH {product_matching_ctes("raw_sales")}
    SELECT compact AS compact_text, sum(row_count)::BIGINT AS row_count, name AS product, similarity
    FROM ruled LEFT JOIN fuzzy ON compact = text
    WHERE by_rule IS NULL AND compact <> '' GROUP BY ALL"""

PARSE_PRICE = f"SELECT row_id, {price('price')} AS price FROM raw_sales"

PARSE_QUANTITY = f"SELECT row_id, {quantity('quantity')} AS quantity FROM raw_sales"

PARSE_DATE_WINDOWED = f"""
    WITH {parsed_dates_cte("raw_sales", "order_date")}
    SELECT row_id, windowed AS order_date
    FROM raw_sales LEFT JOIN dates ON order_date = date_cell"""

DROP_INCOMPLETE = f"""
    WITH {cleaning_ctes()}
    SELECT *
    FROM (SELECT row_id, order_id, order_date, product, region, quantity, price FROM parsed)
    WHERE COLUMNS(*) IS NOT NULL"""

FILTER_POSITIVE = f"SELECT * FROM ({DROP_INCOMPLETE}) WHERE quantity > 0 AND price > 0"

RECOMPUTE_TOTAL = (
    f"WITH {cleaning_ctes()} SELECT row_id, {SALES_COLUMNS_SQL} FROM valid"
)
