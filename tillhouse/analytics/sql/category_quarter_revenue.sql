SELECT
    year, quarter, category,
    count(DISTINCT sales_key) AS transactions,
    sum(quantity)::BIGINT AS units_sold,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS profit_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin_pct,
    (100 * sum(gross_revenue) / nullif(any_value(of_year), 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS revenue_share_pct
FROM (SELECT *, sum(gross_revenue) OVER (PARTITION BY year) AS of_year FROM net_sales)
GROUP BY ALL
