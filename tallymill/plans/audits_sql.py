"""DuckDB reference queries for :mod:`tallymill.plans.audits`."""

from tallymill.plans.cells_sql import (
    round_to_cents,
    parsed_dates_cte,
    month,
    price,
    normalize_cell,
)
from tallymill.plans.cleaning_sql import SALES_COLUMNS_SQL, cleaning_ctes

INVALID_REASON = """
    CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN order_date IS NULL THEN 'bad_date'
         WHEN product IS NULL THEN 'bad_product' WHEN region IS NULL THEN 'bad_region'
         WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
         WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END"""

REJECTED_SALES_ROWS = f"""
    WITH {cleaning_ctes()},
    judged AS (SELECT row_id, order_id, {INVALID_REASON} AS reason FROM parsed),
    dropped AS (
        SELECT row_id, coalesce(reason, 'duplicate') AS reason,
               CASE WHEN judged.reason IS NULL
                    THEN min(row_id) OVER (PARTITION BY order_id, judged.reason) END AS kept_row_id
        FROM judged QUALIFY row_id IS DISTINCT FROM kept_row_id)
    SELECT dropped.*, {SALES_COLUMNS_SQL} FROM dropped JOIN raw_sales USING (row_id)"""

SALVAGE_REJECTED_SALES = f"""
    WITH {cleaning_ctes()},
    labelled AS (
        SELECT lower({normalize_cell("product")}) AS spelling, any_value(true_product) AS agreed
        FROM product_labels GROUP BY spelling
        HAVING count(DISTINCT true_product) = 1
           AND agreed IN ('Rice', 'Beans', 'Garri', 'Yam', 'Oil')),
    lost AS (
        SELECT *, {price("total")} AS stated,
               CASE WHEN stated > 0 AND price > 0
                     AND NOT regexp_matches(coalesce({normalize_cell("given.quantity")}, ''), '[0-9]')
                    THEN stated / price END AS implied
        FROM parsed LEFT JOIN labelled ON spelling = lower({normalize_cell("given.product")})
        WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cleaned)),
    mended AS (
        SELECT order_id, row_id, order_date, coalesce(lost.product, agreed) AS product, region,
               coalesce(lost.quantity, CASE WHEN abs(implied - round(implied)) <= 0.001
                                            THEN try_cast(implied AS INTEGER) END) AS quantity,
               coalesce(lost.price, CASE WHEN stated > 0 AND lost.quantity > 0
                                         THEN stated / lost.quantity END) AS price,
               concat_ws(',', if(lost.product IS NULL, 'product', NULL),
                         if(lost.quantity IS NULL, 'quantity', NULL),
                         if(lost.price IS NULL, 'price', NULL)) AS repaired
        FROM lost)
    SELECT order_id, row_id, order_date, product, region, quantity,
           {round_to_cents("mended.price")} AS price, {round_to_cents("quantity * mended.price")} AS total, repaired
    FROM mended
    WHERE order_date IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL
      AND quantity > 0 AND mended.price > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1"""

ROW_AUDIT = f"""
    WITH {cleaning_ctes(order="export_id, order_id")},
    staged AS (
        SELECT export_id,
               CASE WHEN order_id IS NULL THEN 'blank_key'
                    WHEN order_date IS NULL OR product IS NULL OR region IS NULL
                      OR quantity IS NULL OR price IS NULL THEN 'incomplete'
                    WHEN quantity <= 0 OR price <= 0 THEN 'not_positive'
                    WHEN row_id IN (SELECT row_id FROM cleaned) THEN 'cleaned'
                    ELSE 'duplicates' END AS stage
        FROM parsed)
    SELECT export_id, count(*) AS rows_read,
           count(*) FILTER (stage = 'blank_key') AS blank_key,
           count(*) FILTER (stage = 'incomplete') AS incomplete,
           count(*) FILTER (stage = 'not_positive') AS not_positive,
           count(*) FILTER (stage = 'duplicates') AS duplicates,
           count(*) FILTER (stage = 'cleaned') AS cleaned
    FROM staged GROUP BY export_id"""

DUPLICATE_ORDER_CONFLICTS = f"""
    WITH {cleaning_ctes()}
    SELECT order_id, count(*) AS valid_rows,
           count(DISTINCT (order_date, product, region, quantity, price, total)) AS versions,
           count(DISTINCT export_id) AS exports,
           arg_min(total, row_id) AS kept_total, arg_max(total, row_id) AS last_total,
           list_sum(list(total ORDER BY row_id)[2:]) AS dropped_total
    FROM valid GROUP BY order_id HAVING count(*) > 1"""

CLEANING_REVENUE_GAIN = rf"""
    WITH {cleaning_ctes()},
    judged AS (
        SELECT {month("order_date")} AS reporting_month, total,
               given.order_id = order_id AND given.product = product AND given.region = region
                 AND given.order_date = strftime(order_date, '%Y-%m-%d')
                 AND regexp_full_match(given.quantity, '\d+(\.\d+)?')
                 AND regexp_full_match(given.price, '\d+(\.\d+)?') AS neat
        FROM cleaned)
    SELECT reporting_month,
           count(*) FILTER (neat) AS neat_orders, count(*) FILTER (NOT neat) AS repaired_orders,
           coalesce(sum(total) FILTER (neat), 0) AS neat_revenue,
           coalesce(sum(total) FILTER (NOT neat), 0) AS repaired_revenue,
           100 * repaired_revenue / nullif(neat_revenue, 0) AS gain_pct
    FROM judged GROUP BY reporting_month"""

TOTAL_MISMATCH_AUDIT = f"""
    WITH {cleaning_ctes()},
    totals AS (
        SELECT order_id, {round_to_cents(price("given.total"))} AS stated_total, total AS computed_total
        FROM cleaned)
    SELECT *, {round_to_cents("computed_total - stated_total")} AS difference
    FROM totals WHERE difference IS DISTINCT FROM 0"""

LATE_ARRIVAL_REPORT = f"""
    WITH {cleaning_ctes()},
    arrivals AS (
        SELECT {month("order_date")} AS reporting_month,
               date_diff('month', {month("order_date")}, {month("received_at")})::INTEGER
                 AS months_late,
               count(*) AS order_count, sum(total) AS revenue
        FROM cleaned GROUP BY 1, 2)
    SELECT *, 100 * sum(revenue) OVER (PARTITION BY reporting_month ORDER BY months_late)
                / nullif(sum(revenue) OVER (PARTITION BY reporting_month), 0) AS known_pct
    FROM arrivals"""

RECONCILE_EXPORT_WITH_TABLE = f"""
    WITH {cleaning_ctes()}
    SELECT {month("coalesce(t.order_date, e.order_date)")} AS reporting_month,
           CASE WHEN t.order_id IS NULL THEN 'export_only' WHEN e.order_id IS NULL THEN 'table_only'
                WHEN (e.order_date, e.product, e.region, e.quantity)
                     = (t.order_date, t.product, t.region, t.quantity)
                 AND abs(e.price - t.price) < 0.005 AND abs(e.total - t.total) < 0.005 THEN 'equal'
                ELSE 'different' END AS status,
           count(*) AS order_count, coalesce(sum(e.total), 0) AS export_revenue,
           coalesce(sum(t.total), 0) AS table_revenue
    FROM cleaned AS e FULL JOIN sales_data AS t ON e.order_id = t.order_id GROUP BY 1, 2"""

AMBIGUOUS_DATE_AUDIT = f"""
    WITH {parsed_dates_cte("raw_sales", "order_date")}
    SELECT date_text, windowed AS cleaner_date, dayfirst::DATE AS loader_date,
           count(*) AS row_count,
           coalesce({month("windowed")} <> {month("dayfirst")}, false) AS moves_month
    FROM raw_sales JOIN dates ON order_date = date_cell
    WHERE windowed IS DISTINCT FROM dayfirst::DATE GROUP BY date_text, windowed, dayfirst"""

_SALES_CELLS = f"""
    SELECT column_name, cell FROM raw_sales
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({SALES_COLUMNS_SQL}))"""

RAW_COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT 'raw_sales' AS table_name, * FROM ({_SALES_CELLS})
        UNION ALL
        SELECT 'raw_transactions', column_name, cell FROM raw_transactions
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))),
    tidied AS (SELECT *, {normalize_cell("cell")} AS text FROM cells),
    counted AS (
        SELECT *, nullif(count(text) OVER (PARTITION BY table_name, column_name, text), 0) AS copies
        FROM tidied)
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing_count,
           count(*) FILTER (text <> cell) AS padded_count, count(DISTINCT text) AS distinct_count,
           max(length(text))::INTEGER AS max_length,
           first(text ORDER BY copies DESC NULLS LAST, text) AS top_value, max(copies) AS top_count
    FROM counted GROUP BY 1, 2"""

APPROX_FREQUENT_VALUES = f"""
    SELECT column_name, cell AS cell_value, count(*) AS approx_count
    FROM ({_SALES_CELLS}) WHERE cell IS NOT NULL
    GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM raw_sales)"""
