SELECT
    src_store_id, rule,
    count(gap) AS checked,
    count(*) FILTER (gap IS NULL) AS unchecked,
    count(nullif(gap, 0)) AS violations,
    ifnull(sum(abs(gap)), 0)::DECIMAL(38, 2) AS total_gap
FROM (
    SELECT src_store_id, 'revenue' AS rule, unit_price::DECIMAL(24, 2) * quantity - gross_revenue AS gap FROM stg_sales
    UNION ALL
    SELECT src_store_id, 'profit', gross_revenue - standard_cost - gross_profit FROM stg_sales
)
GROUP BY ALL
