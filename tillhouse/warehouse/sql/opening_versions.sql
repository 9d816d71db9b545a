SELECT
    src_customer_id AS customer_id,
    full_name,
    ifnull(loyalty_tier, 'Bronze') AS loyalty_tier,
    ifnull(registration_date, DATE '1900-01-01') AS scd_start_date
FROM stg_customers
WHERE src_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_customer_id ORDER BY feed_seq) = 1
