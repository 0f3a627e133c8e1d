"""DuckDB SQL equivalents of the final results of :mod:`tallymill.plans.streams`."""

from tallymill.plans.audits_sql import INVALID_REASON
from tallymill.plans.cleaning_sql import SALES_COLUMNS_SQL, CLEAN_SALES, cleaning_ctes
from tallymill.plans.loading_sql import loading_ctes
from tallymill.plans.revenue_sql import monthly_report
from tallymill.plans.transactions_sql import TRANSACTION_MOM_REPORT

_REJECT_REASONS = (
    "no_order_id",
    "bad_date",
    "bad_product",
    "bad_region",
    "bad_quantity",
    "bad_price",
)

STREAM_CLEAN_SALES = CLEAN_SALES

STREAM_MONTHLY_GROWTH = TRANSACTION_MOM_REPORT

STREAM_REJECT_MONITOR = f"""
    WITH {cleaning_ctes()}
    SELECT window_start, count(*) AS rows_read,
           {", ".join(f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in _REJECT_REASONS)},
           100 * count(reason) / count(*) AS invalid_pct
    FROM (SELECT received_at::DATE - unnest(range(7))::INTEGER AS window_start,
                 {INVALID_REASON} AS reason
          FROM parsed)
    GROUP BY window_start"""

STREAM_UPSERT_CORRECTIONS = f"""
    WITH {loading_ctes("sales_corrections", "batch_id")}
    SELECT {SALES_COLUMNS_SQL}, batch_id AS last_batch_id
    FROM (SELECT * FROM rated WHERE status = 'ok' UNION ALL BY NAME SELECT * FROM sales_data)
    QUALIFY row_number()
      OVER (PARTITION BY order_id ORDER BY batch_id DESC NULLS LAST, row_id DESC) = 1"""

STREAM_RESTATED_REVENUE = monthly_report(f"({STREAM_UPSERT_CORRECTIONS})")
