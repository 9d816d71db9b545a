SELECT
    day_of_week, is_weekend,
    count(DISTINCT sales_key) AS transactions,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket_size,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    (rank() OVER (ORDER BY sum(gross_revenue) DESC NULLS LAST))::INT AS day_rank
FROM net_sales
GROUP BY 1, 2
