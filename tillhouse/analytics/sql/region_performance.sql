SELECT
    region,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    count(DISTINCT store_key) AS stores
FROM net_sales
GROUP BY ALL
