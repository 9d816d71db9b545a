SELECT
    loyalty_tier, age_group, income_bracket,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT sales_key) AS transactions,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket_size,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    revenue_crore::DOUBLE / customers AS revenue_per_customer_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    (100 * sum(gross_revenue) / nullif(any_value(overall), 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS revenue_share_pct
FROM (SELECT *, sum(gross_revenue) OVER () AS overall FROM net_sales)
GROUP BY 1, 2, 3
