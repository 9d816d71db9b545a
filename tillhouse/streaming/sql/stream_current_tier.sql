SELECT
    src_customer_id AS customer_id, loyalty_tier, effective_date,
    count(*) OVER (PARTITION BY src_customer_id) AS notices
FROM stg_tier_changes
WHERE src_customer_id IS NOT NULL AND loyalty_tier IS NOT NULL AND effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_customer_id ORDER BY effective_date DESC, feed_seq DESC) = 1
