SELECT
    store_name, city, state, store_format,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    count(DISTINCT customer_key) AS customers,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    (rank() OVER (ORDER BY sum(gross_revenue) DESC NULLS LAST))::INT AS rank
FROM net_sales
GROUP BY 1, 2, 3, 4
ORDER BY rank, 1, 2, 3, 4
LIMIT 10
