WITH years AS (
    SELECT
        year, category,
        (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
        (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS profit_crore
    FROM net_sales
    GROUP BY ALL
)
SELECT *, (100 * (revenue_crore - prev_year) / nullif(prev_year, 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS yoy_growth
FROM (SELECT *, lag(revenue_crore) OVER (PARTITION BY category ORDER BY year) AS prev_year FROM years)
