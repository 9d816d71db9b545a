SELECT
    CASE grouping(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END
        AS level,
    region, state, city,
    count(DISTINCT sales_key) AS transactions,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS profit_crore
FROM net_sales
GROUP BY ROLLUP (region, state, city)
HAVING count(*) > 0
