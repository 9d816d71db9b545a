SELECT
    fiscal_year, region, category, loyalty_tier, promotion_type,
    count(*) AS sale_rows,
    count(DISTINCT customer_key) AS customers,
    sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
    sum(gross_profit)::DECIMAL(24, 2) AS gross_profit
FROM net_sales
GROUP BY ALL
