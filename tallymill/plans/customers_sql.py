"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.customers`."""

from tallymill.plans.cells_sql import month, strip

_ORDERS = f"""
    SELECT order_id, transaction_timestamp, coalesce(revenue, 0) AS amount,
           {strip("customer_full_name", also="")} AS customer_name
    FROM revenue_data WHERE customer_name <> ''"""

_CUSTOMERS = f"""
    SELECT customer_name, count(*) AS order_count, sum(amount) AS spend,
           max(transaction_timestamp) AS last_purchase
    FROM ({_ORDERS}) GROUP BY customer_name"""

CUSTOMER_SEGMENTS = f"""
    SELECT *, CASE WHEN 2 * spend * count(*) OVER () >= 3 * sum(spend) OVER () THEN 'high'
                   WHEN 2 * spend * count(*) OVER () < sum(spend) OVER () THEN 'low'
                   ELSE 'mid' END AS segment
    FROM ({_CUSTOMERS})"""


def _quintile_score(worst_first_order: str) -> str:
    zero_based_rank = f"rank() OVER (ORDER BY {worst_first_order}) - 1"
    return f"CAST(1 + 5 * ({zero_based_rank}) // count(*) OVER () AS INTEGER)"


CUSTOMER_RFM_SCORES = f"""
    SELECT *, {_quintile_score("recency_days DESC")} AS r_score, {_quintile_score("order_count")} AS f_score,
           {_quintile_score("spend")} AS m_score
    FROM (SELECT customer_name,
                 CAST((SELECT max(transaction_timestamp)::DATE FROM revenue_data)
                      - last_purchase::DATE AS INTEGER) AS recency_days,
                 order_count, spend
          FROM ({_CUSTOMERS}))"""

CUSTOMER_CONCENTRATION = f"""
    SELECT customer_name, spend, row_number() OVER places AS spend_rank,
           sum(spend) OVER places AS cumulative_spend,
           100 * cumulative_spend::DOUBLE / nullif(sum(spend) OVER (), 0) AS cumulative_pct
    FROM ({_CUSTOMERS}) WINDOW places AS (ORDER BY spend DESC, customer_name)"""

CUSTOMER_RUNNING_SPEND = f"""
    SELECT order_id, customer_name, row_number() OVER history AS order_no,
           CAST(transaction_timestamp::DATE - lag(transaction_timestamp::DATE) OVER history
                AS INTEGER) AS days_since_previous,
           sum(amount) OVER history AS running_spend
    FROM ({_ORDERS})
    WINDOW history AS (PARTITION BY customer_name ORDER BY transaction_timestamp, order_id)"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH orders AS (
        SELECT *, {month("transaction_timestamp")} AS order_month,
               min(order_month) OVER (PARTITION BY customer_name) AS cohort_month
        FROM ({_ORDERS})),
    sizes AS (
        SELECT cohort_month, count(DISTINCT customer_name) AS cohort_size FROM orders GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customer_name) AS active_customers, sum(amount) AS revenue,
           100 * active_customers / cohort_size AS retention_pct
    FROM orders JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

CUSTOMER_REVENUE_MOVEMENTS = f"""
    WITH spends AS (
        SELECT coalesce({strip("customer_full_name", also="")}, '') AS name,
               {month("transaction_timestamp")} AS reporting_month,
               dense_rank() OVER (ORDER BY reporting_month) AS n,
               sum(coalesce(revenue, 0)) AS spend
        FROM revenue_data GROUP BY 1, 2),
    moves AS (
        SELECT n, coalesce(spend, 0) AS amount, amount - coalesce(earlier, 0) AS change,
               CASE WHEN name = '' THEN 'unnamed' WHEN spend IS NULL THEN 'lapsed'
                    WHEN n = min(n) OVER (PARTITION BY name) THEN 'new'
                    WHEN earlier IS NULL THEN 'returned'
                    WHEN change > 0 THEN 'growth' ELSE 'shrink' END AS kind
        FROM spends
        FULL JOIN (SELECT name, n + 1 AS n, spend AS earlier FROM spends) USING (name, n))
    SELECT reporting_month, sum(amount) AS revenue, {", ".join(
        f"sum(if(kind = '{kind}', change, 0)) AS {kind}_change"
        for kind in ("new", "returned", "growth", "shrink", "lapsed", "unnamed"))}
    FROM moves JOIN (SELECT DISTINCT n, reporting_month FROM spends) USING (n)
    GROUP BY reporting_month"""
