SELECT full_date, transactions, units_sold, gross_revenue, gross_profit, "returns", avg_margin_pct, last_load
FROM v_daily_sales
JOIN (
    SELECT
        full_date,
        max(CASE WHEN etl_load_date > DATE '2024-06-30' THEN 3 WHEN etl_load_date > DATE '2023-12-31' THEN 2 ELSE 1 END)
            AS last_load
    FROM all_sales
    GROUP BY ALL
) USING (full_date)
