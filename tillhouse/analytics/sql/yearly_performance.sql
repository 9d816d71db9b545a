SELECT
    year,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS profit_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    count(DISTINCT customer_key) AS customers
FROM net_sales
GROUP BY ALL
