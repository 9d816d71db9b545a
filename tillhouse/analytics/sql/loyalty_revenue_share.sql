SELECT
    loyalty_tier,
    count(DISTINCT customer_key) AS customers,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    (100 * sum(gross_revenue) / nullif(any_value(overall), 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS share_pct,
    (100 * revenue_crore / nullif(sum(revenue_crore) OVER (), 0))::DECIMAL(38, 8)::DECIMAL(18, 1) AS mix_pct,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket
FROM (SELECT *, sum(gross_revenue) OVER () AS overall FROM net_sales)
GROUP BY 1
