"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.loading`."""

from tallymill.plans.cells_sql import (
    parsed_dates_cte,
    cast_to_money,
    month,
    strict_number,
    normalize_cell,
)
from tallymill.plans.cleaning_sql import (
    SALES_COLUMN_NAMES,
    SALES_COLUMNS_SQL,
    cleaning_ctes,
)
from tallymill.plans.revenue_sql import monthly_report

_VALUE_COLUMNS = ", ".join(SALES_COLUMN_NAMES[1:])


def loading_ctes(table: str, batch_id_expr: str = "0") -> str:
    """Build the ``rated``, ``verdicts`` and ``accepted`` CTEs to validate a raw table's batches."""
    return f"""{parsed_dates_cte(table, "order_date", "load_dates")},
    numbers AS (
        SELECT row_id, {batch_id_expr} AS batch_id, {normalize_cell("order_id")} AS order_id,
               dayfirst::DATE AS order_date, {normalize_cell("product")} AS product,
               {normalize_cell("region")} AS region, {strict_number("quantity")} AS quantity,
               {strict_number("price")} AS price, {strict_number("total")} AS total
        FROM {table} LEFT JOIN load_dates ON order_date = date_cell),
    typed AS (
        SELECT * REPLACE (try_cast(trunc(quantity) AS INTEGER) AS quantity,
                          {cast_to_money("price", 12)} AS price, {cast_to_money("total")} AS total),
               {" OR ".join(f"numbers.{name} IS NULL" for name in SALES_COLUMN_NAMES)} AS invalid
        FROM numbers),
    rated AS (
        SELECT *, length(order_id) > 32 OR length(product) > 20 OR length(region) > 10 AS long_text,
               quantity IS NULL OR price IS NULL OR total IS NULL AS overflows,
               CASE WHEN invalid THEN 'invalid'
                    WHEN long_text OR overflows THEN 'unfit' ELSE 'ok' END AS status,
               count(*) OVER (PARTITION BY batch_id, order_id, invalid) AS copies
        FROM typed),
    verdicts AS (
        SELECT batch_id, count(*) AS rows_read, count(*) FILTER (invalid) AS invalid_rows,
               count(DISTINCT order_id) FILTER (copies > 1 AND NOT invalid) AS repeated_keys,
               count(*) FILTER (long_text AND NOT invalid) AS long_text_rows,
               count(*) FILTER (overflows AND NOT invalid) AS overflow_rows,
               rows_read > invalid_rows
                 AND repeated_keys + long_text_rows + overflow_rows = 0 AS accepted
        FROM rated GROUP BY batch_id),
    accepted AS (
        SELECT {SALES_COLUMNS_SQL}, batch_id FROM rated
        WHERE status = 'ok' AND batch_id IN (SELECT batch_id FROM verdicts WHERE accepted))"""


_STAGED_CTES = loading_ctes("staged_sales")
_CORRECTION_CTES = loading_ctes("sales_corrections", "batch_id")

_CLEANED_AS_TEXT = "written AS (SELECT row_id, export_id, {} FROM cleaned)".format(
    ", ".join(f"{name}::VARCHAR AS {name}" for name in SALES_COLUMN_NAMES)
)

_ROW_VERSIONS = (
    f"SELECT * FROM accepted UNION ALL SELECT {SALES_COLUMNS_SQL}, NULL FROM sales_data"
)

_LATEST_VERSION_FILTER = "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC NULLS LAST) = 1"

PARSE_DATE_DAYFIRST = f"""
    WITH {parsed_dates_cte("staged_sales", "order_date")}
    SELECT row_id, dayfirst AS parsed_at
    FROM staged_sales LEFT JOIN dates ON order_date = date_cell"""

COERCE_NUMERIC = f"""
    SELECT *, {cast_to_money("price_number")} AS price_money, {cast_to_money("total_number")} AS total_money
    FROM (SELECT row_id, {strict_number("quantity")} AS quantity_number,
                 {strict_number("price")} AS price_number, {strict_number("total")} AS total_number
          FROM staged_sales)"""

ROUND_MONEY = f"""
    SELECT * EXCLUDE (quantity_number) FROM ({COERCE_NUMERIC})
    WHERE price_number <> price_money::DOUBLE OR total_number <> total_money::DOUBLE"""

FILTER_VALID_ROWS = f"""
    WITH {_STAGED_CTES} SELECT row_id, {SALES_COLUMNS_SQL} FROM numbers
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in SALES_COLUMN_NAMES)}"""

_LOADABLE_ROWS = f"WITH {_STAGED_CTES} SELECT row_id, {SALES_COLUMNS_SQL} FROM rated WHERE status = 'ok'"

CONFORM_TO_TABLE = f"""
    WITH {_STAGED_CTES}
    SELECT row_id, status, {SALES_COLUMNS_SQL} FROM rated WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT row_id, status FROM rated WHERE status <> 'ok'"""

CHECK_CONSTRAINTS = f"WITH {_CORRECTION_CTES} SELECT * FROM verdicts"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN l.{name} <> t.{name} THEN '{name}' END"
    for name in SALES_COLUMN_NAMES[1:]
)

UPSERT_CHANGE_SET = f"""
    SELECT row_id, l.order_id,
           CASE WHEN t.order_id IS NULL THEN 'insert'
                WHEN concat({_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'update' END AS change_type,
           nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns,
           (l.total - coalesce(t.total, 0))::DECIMAL(15,2) AS revenue_change
    FROM ({_LOADABLE_ROWS}) AS l LEFT JOIN sales_data AS t ON l.order_id = t.order_id"""

UPSERT_BY_KEY = f"""
    WITH ok AS ({_LOADABLE_ROWS}),
    batch AS (SELECT * FROM ok WHERE (SELECT count(*) = count(DISTINCT order_id) FROM ok))
    SELECT {SALES_COLUMNS_SQL} FROM (SELECT * FROM batch UNION ALL BY NAME SELECT * FROM sales_data)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC NULLS LAST) = 1"""

LOAD_SALES = f"WITH {_STAGED_CTES} SELECT {SALES_COLUMNS_SQL} FROM ({_ROW_VERSIONS}) {_LATEST_VERSION_FILTER}"

LOAD_SALES_DATABASE = LOAD_SALES

LOAD_SALES_REPLACE = f"""
    WITH {_STAGED_CTES}
    SELECT {SALES_COLUMNS_SQL} FROM accepted
    UNION ALL
    SELECT {SALES_COLUMNS_SQL} FROM sales_data WHERE NOT EXISTS (SELECT 1 FROM accepted)"""

CLEANED_AND_LOADED = f"""
    WITH {cleaning_ctes()}, {_CLEANED_AS_TEXT}, {loading_ctes("written")}
    SELECT {SALES_COLUMNS_SQL} FROM ({_ROW_VERSIONS}) {_LATEST_VERSION_FILTER}"""

SALES_END_TO_END = monthly_report(f"({CLEANED_AND_LOADED})")

SQL_ON_LOADED_TABLE = f"""
    SELECT 'before' AS stage, * FROM ({monthly_report("sales_data")})
    UNION ALL SELECT 'after', * FROM ({monthly_report(f"({LOAD_SALES})")})"""

REPLAY_CORRECTION_LOADS = f"""
    WITH {_CORRECTION_CTES} SELECT {SALES_COLUMNS_SQL}, batch_id AS last_batch_id FROM ({_ROW_VERSIONS}) {_LATEST_VERSION_FILTER}"""

BACKFILL_DAILY_EXPORTS = f"""
    WITH {cleaning_ctes(order="export_id, order_id")}, {_CLEANED_AS_TEXT},
         {loading_ctes("written", "export_id")}
    SELECT {SALES_COLUMNS_SQL}, batch_id AS export_id FROM accepted {_LATEST_VERSION_FILTER}"""

ORDER_VERSION_HISTORY = f"""
    WITH {_CORRECTION_CTES},
    versions AS (
        SELECT * FROM ({_ROW_VERSIONS}) WHERE order_id IN (SELECT order_id FROM accepted)
        QUALIFY ({_VALUE_COLUMNS}) IS DISTINCT FROM
                lag(({_VALUE_COLUMNS})) OVER (PARTITION BY order_id ORDER BY batch_id NULLS FIRST))
    SELECT order_id, CAST(row_number() OVER history AS INTEGER) AS version_no, {_VALUE_COLUMNS},
           batch_id AS from_batch_id, lead(batch_id) OVER history AS to_batch_id
    FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY batch_id NULLS FIRST)"""

# Recompute the aggregates from full table snapshots before and after each accepted batch.
INCREMENTAL_MONTHLY_REVENUE = f"""
    WITH {_CORRECTION_CTES},
    moments AS (SELECT batch_id, unnest([false, true]) AS applied FROM verdicts WHERE accepted),
    snapshots AS (
        SELECT m.batch_id, applied, {month("order_date")} AS reporting_month, total
        FROM moments AS m JOIN ({_ROW_VERSIONS}) AS s
          ON s.batch_id IS NULL OR s.batch_id < m.batch_id + applied::INTEGER
        QUALIFY row_number() OVER (PARTITION BY m.batch_id, applied, order_id
                                   ORDER BY s.batch_id DESC NULLS LAST) = 1)
    SELECT batch_id, reporting_month,
           count(*) FILTER (applied) - count(*) FILTER (NOT applied) AS orders_change,
           count(*) FILTER (applied) AS orders_after,
           sum(CASE WHEN applied THEN total ELSE -total END) AS revenue_change,
           coalesce(sum(total) FILTER (applied), 0) AS revenue_after
    FROM snapshots GROUP BY 1, 2 HAVING orders_change <> 0 OR revenue_change <> 0"""
