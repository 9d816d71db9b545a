SELECT
    count(*) AS total_records,
    count(*) FILTER (gross_revenue <= 0) AS zero_revenue,
    count(*) FILTER (quantity <= 0) AS zero_quantity,
    count(*) FILTER (profit_margin_pct < -10) AS negative_margin,
    count(*) - count(full_date) AS null_date_key,
    (SELECT orphan_sales FROM dq_orphan_sales) AS null_customer_key,
    (100 * count(full_date) FILTER (gross_revenue > 0 AND quantity > 0) / nullif(count(*), 0))
        ::DECIMAL(38, 8)::DECIMAL(18, 2) AS data_quality_score_pct
FROM keyed_sales
LEFT JOIN dim_date ON sale_date = full_date
