WITH tier_events AS (
    SELECT * FROM opening_versions
    UNION ALL
    SELECT customer_id, full_name, n.loyalty_tier, effective_date
    FROM stg_tier_changes AS n
    JOIN opening_versions ON src_customer_id = customer_id AND effective_date > scd_start_date
    WHERE n.loyalty_tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY feed_seq DESC) = 1
), moves AS (
    SELECT * FROM tier_events
    QUALIFY loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY scd_start_date)
)
SELECT *,
    lead(scd_start_date, 1, DATE '9999-12-31') OVER (PARTITION BY customer_id ORDER BY scd_start_date) AS scd_end_date,
    (scd_start_date = max(scd_start_date) OVER (PARTITION BY customer_id))::INT AS is_current
FROM moves
