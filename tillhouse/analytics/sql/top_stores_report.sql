SELECT
    store_name, city, state, store_format, region,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin
FROM net_sales
GROUP BY ALL
ORDER BY sum(gross_revenue) DESC NULLS LAST, 1, 2, 3, 4
LIMIT 20
