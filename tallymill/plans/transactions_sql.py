"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.transactions`."""

from tallymill.plans.cells_sql import (
    parsed_dates_cte,
    cast_to_money,
    month,
    ratio,
    strict_number,
    normalize_cell,
)
from tallymill.plans.revenue_sql import monthly_report

_EXPECTED_REVENUE_EXPR = "unit_price::DECIMAL(24,2) * quantity - discount_amount + tax_amount + shipping_amount"

_PARSED_DATES_CTE = parsed_dates_cte("raw_transactions", "transaction_timestamp")


def _clean_text_columns(*columns: str) -> str:
    return ", ".join(f"{normalize_cell(column)} AS {column}" for column in columns)


def _parse_amount_columns(*columns: str) -> str:
    return ", ".join(
        f"{cast_to_money(strict_number(column))} AS {column}" for column in columns
    )


def _build_growth_report_sql(source: str) -> str:
    report_sql = monthly_report(source, "transaction_timestamp", "revenue")
    return (
        f"SELECT * EXCLUDE (total_orders, ytd_cumulative_revenue) FROM ({report_sql})"
    )


CLEAN_TRANSACTIONS = f"""
    WITH {_PARSED_DATES_CTE},
    typed AS (
        SELECT row_id, {_clean_text_columns("transaction_id")}, dayfirst AS transaction_timestamp,
               {_clean_text_columns("order_id", "customer_full_name", "customer_country")},
               lower({normalize_cell("product_name")}) AS product_name,
               {_clean_text_columns("sales_channel", "payment_method", "currency_code")},
               {_parse_amount_columns("unit_price")},
               [try_cast(n AS INTEGER) FOR n IN [{strict_number("quantity")}] IF n = trunc(n)][1]
                 AS quantity,
               {_parse_amount_columns("discount_amount", "tax_amount", "shipping_amount", "revenue")}
        FROM raw_transactions JOIN dates ON transaction_timestamp = date_cell),
    firsts AS (
        SELECT *, try_cast({_EXPECTED_REVENUE_EXPR} AS DECIMAL(14,2)) AS rebuilt
        FROM typed WHERE order_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1)
    SELECT * EXCLUDE (row_id, rebuilt) REPLACE (coalesce(revenue, rebuilt) AS revenue),
           CASE WHEN firsts.revenue IS NOT NULL THEN 'stated'
                WHEN rebuilt IS NOT NULL THEN 'rebuilt' ELSE 'lost' END AS revenue_source
    FROM firsts"""

TRANSACTION_MOM_REPORT = _build_growth_report_sql("revenue_data")

TRANSACTIONS_END_TO_END = _build_growth_report_sql(
    f"""(WITH cleaned AS ({CLEAN_TRANSACTIONS})
         SELECT * FROM cleaned
         UNION ALL BY NAME
         SELECT * FROM revenue_data ANTI JOIN cleaned USING (order_id))"""
)

DEDUP_EXACT_ROWS = """
    SELECT min(row_id) AS first_row_id, count(*) AS copies, transaction_id, transaction_timestamp,
           order_id, customer_full_name, customer_country, product_name, sales_channel,
           payment_method, currency_code, unit_price, quantity, discount_amount, tax_amount,
           shipping_amount, revenue
    FROM raw_transactions GROUP BY ALL"""

_DEFECT_CONDITIONS = {
    "missing_ids": f"{normalize_cell('transaction_id')} IS NULL",
    "blank_names": f"{normalize_cell('customer_full_name')} IS NULL",
    "odd_times": "dayfirst IS NULL OR strftime(dayfirst, '%Y-%m-%d %H:%M:%S') <> date_text",
    "odd_case": "({0} = lower({0})) <> ({0} = upper({0}))".format(
        normalize_cell("product_name")
    ),
    "padded_countries": f"{normalize_cell('customer_country')} <> customer_country",
    "bad_revenue": f"{strict_number('revenue')} IS NULL",
    "bad_prices": f"{strict_number('unit_price')} IS NULL",
}

TRANSACTION_DEFECT_REPORT = f"""
    WITH {_PARSED_DATES_CTE}
    SELECT {month("dayfirst")} AS reporting_month, count(*) AS row_count,
           {", ".join(f"count(*) FILTER ({condition}) AS {name}" for name, condition in _DEFECT_CONDITIONS.items())},
           count(*) FILTER ({" OR ".join(_DEFECT_CONDITIONS.values())}) AS defective_rows
    FROM (SELECT DISTINCT * FROM raw_transactions)
    LEFT JOIN dates ON transaction_timestamp = date_cell
    GROUP BY reporting_month"""

REVENUE_RECOVERY = f"""
    SELECT count(*) FILTER (revenue_source = 'stated') AS stated_orders,
           count(*) FILTER (revenue_source = 'rebuilt') AS rebuilt_orders,
           count(*) FILTER (revenue_source = 'lost') AS lost_orders,
           coalesce(sum(revenue) FILTER (revenue_source = 'stated'), 0) AS stated_revenue,
           coalesce(sum(revenue) FILTER (revenue_source = 'rebuilt'), 0) AS rebuilt_revenue,
           {ratio("100 * rebuilt_revenue", "stated_revenue")} AS recovered_pct
    FROM ({CLEAN_TRANSACTIONS})"""

REPAIR_UNIT_PRICES = f"""
    WITH cleaned AS ({CLEAN_TRANSACTIONS})
    SELECT needy.order_id, donor.unit_price, donor.order_id AS donor_order_id
    FROM cleaned AS needy LEFT JOIN cleaned AS donor
      ON donor.product_name = needy.product_name AND donor.currency_code = needy.currency_code
     AND donor.transaction_timestamp <= needy.transaction_timestamp
     AND donor.unit_price IS NOT NULL
    WHERE needy.unit_price IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY needy.order_id
        ORDER BY donor.transaction_timestamp DESC, donor.order_id DESC) = 1"""

REVENUE_IDENTITY_CHECK = f"""
    SELECT order_id,
           CASE WHEN revenue <> expected_revenue THEN 'mismatch' ELSE 'incomplete' END AS status,
           revenue, expected_revenue, revenue - expected_revenue AS difference
    FROM (SELECT *, CAST({_EXPECTED_REVENUE_EXPR} AS DECIMAL(38,2)) AS expected_revenue FROM revenue_data)
    WHERE (revenue = expected_revenue) IS NOT TRUE"""

TOP_PRODUCTS_BY_COUNTRY = f"""
    SELECT customer_country, {month("transaction_timestamp")} AS reporting_month,
           CAST(row_number() OVER (PARTITION BY customer_country, reporting_month
                                   ORDER BY sum(revenue) DESC, product_name) AS INTEGER) AS place,
           product_name, count(*) AS order_count, sum(revenue) AS revenue
    FROM revenue_data
    WHERE customer_country IS NOT NULL AND product_name IS NOT NULL AND revenue IS NOT NULL
    GROUP BY customer_country, reporting_month, product_name QUALIFY place <= 3"""

CHANNEL_REVENUE_BREAKDOWN = f"""
    SELECT year(transaction_timestamp)::INTEGER AS sales_year, currency_code, sales_channel,
           payment_method, count(*) AS order_count, count(*) FILTER (complete) AS complete_orders,
           coalesce(sum(unit_price::DECIMAL(24,2) * quantity) FILTER (complete), 0) AS gross,
           coalesce(sum(discount_amount) FILTER (complete), 0) AS discounts,
           coalesce(sum(tax_amount) FILTER (complete), 0) AS tax,
           coalesce(sum(shipping_amount) FILTER (complete), 0) AS shipping,
           coalesce(sum(revenue) FILTER (complete), 0) AS revenue,
           {ratio("100 * discounts", "gross")} AS discount_pct
    FROM (SELECT *, {_EXPECTED_REVENUE_EXPR} - revenue IS NOT NULL AS complete FROM revenue_data)
    GROUP BY 1, 2, 3, 4"""
