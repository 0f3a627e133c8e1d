-- Orders, revenue, growth and the running total for each month of the sales table, newest first.
-- Run it with: tallymill sql --table PATH --file monthly_revenue_report.sql --output FOLDER

WITH months AS (
    -- The table has one row per order, so counting rows counts orders.
    SELECT trunc(order_date, 'month') AS reporting_month,
           count(*) AS total_orders,
           cast(sum(total) AS decimal(38, 2)) AS current_month_revenue
    FROM sales_data
    GROUP BY ALL
),
series AS (
    SELECT *,
           lag(current_month_revenue) OVER by_month AS previous_month_revenue,
           sum(current_month_revenue) OVER by_month AS ytd_cumulative_revenue
    FROM months
    WINDOW by_month AS (ORDER BY reporting_month)
),
changes AS (
    SELECT *,
           cast((current_month_revenue - previous_month_revenue) * 100000 AS decimal(38, 2)) AS scaled
    FROM series
)
SELECT reporting_month,
       total_orders,
       current_month_revenue,
       previous_month_revenue,
       -- Taking the remainder off first makes the division exact, so it is rounded only once.
       cast(try_divide(scaled - try_mod(scaled, previous_month_revenue), previous_month_revenue)
            / 1000 AS decimal(38, 2)) AS mom_growth_pct,
       ytd_cumulative_revenue
FROM changes
ORDER BY reporting_month DESC;
