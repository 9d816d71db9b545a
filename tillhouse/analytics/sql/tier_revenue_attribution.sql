SELECT
    held.loyalty_tier AS tier_at_sale,
    latest.loyalty_tier AS current_tier,
    count(*) AS sale_rows,
    count(DISTINCT src_customer_id) AS customers,
    ifnull(sum(gross_revenue), 0)::DECIMAL(24, 2) AS revenue
FROM stg_sales
LEFT JOIN customer_versions AS held ON src_customer_id = held.customer_id AND sale_date >= held.scd_start_date
    AND (sale_date < held.scd_end_date OR held.is_current = 1)
LEFT JOIN customer_versions AS latest ON src_customer_id = latest.customer_id AND latest.is_current = 1
WHERE return_flag = 0
GROUP BY ALL
