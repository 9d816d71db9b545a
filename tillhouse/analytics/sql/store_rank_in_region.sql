SELECT
    region, state, city, store_format, store_tier, area_sqft,
    count(DISTINCT sales_key) AS transactions,
    count(DISTINCT customer_key) AS unique_customers,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS profit_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    (sum(gross_revenue) / nullif(area_sqft, 0))::DECIMAL(38, 8)::DECIMAL(18, 0) AS revenue_per_sqft,
    (rank() OVER (PARTITION BY region ORDER BY sum(gross_revenue) DESC NULLS LAST))::INT AS rank_in_region
FROM net_sales
GROUP BY 1, 2, 3, 4, 5, 6
