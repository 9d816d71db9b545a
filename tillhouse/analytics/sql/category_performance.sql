SELECT
    category,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    (100 * sum(return_flag) / count(*))::DECIMAL(38, 8)::DECIMAL(18, 2) AS return_rate
FROM all_sales
GROUP BY ALL
