SELECT
    loyalty_tier,
    count(*) AS customer_versions,
    sum(is_current)::BIGINT AS current_customers,
    count(*) FILTER (scd_end_date = DATE '9999-12-31') AS active_records
FROM customer_versions
GROUP BY ALL
