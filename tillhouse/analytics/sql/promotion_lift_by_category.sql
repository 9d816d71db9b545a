WITH means AS (
    SELECT category, promotion_name, count(*) AS sale_rows, avg(gross_revenue) AS revenue, avg(quantity) AS units
    FROM net_sales
    GROUP BY ALL
)
SELECT
    m.category, m.promotion_name, m.sale_rows,
    m.revenue::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_revenue,
    b.revenue::DECIMAL(38, 8)::DECIMAL(18, 2) AS baseline_avg_revenue,
    (100 * (m.revenue - b.revenue) / nullif(b.revenue, 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS revenue_lift_pct,
    (100 * (m.units - b.units) / nullif(b.units, 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS units_lift_pct
FROM means AS m
LEFT JOIN means AS b ON b.category IS NOT DISTINCT FROM m.category AND b.promotion_name = 'No Promotion'
WHERE m.promotion_name <> 'No Promotion'
