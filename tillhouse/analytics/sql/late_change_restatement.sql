WITH reported AS (
    SELECT row_number() OVER () AS sale_no, *
    FROM stg_sales
    JOIN opening_versions ON src_customer_id = customer_id AND sale_date >= scd_start_date
    WHERE sale_date <= DATE '2023-12-31' AND etl_load_date <= DATE '2023-12-31'
)
SELECT
    src_txn_id AS sales_key, customer_id, sale_date, gross_revenue,
    ifnull(
        last(n.loyalty_tier ORDER BY effective_date, feed_seq) FILTER (n.etl_load_date <= DATE '2023-12-31'),
        r.loyalty_tier
    ) AS old_tier,
    ifnull(last(n.loyalty_tier ORDER BY effective_date, feed_seq), r.loyalty_tier) AS new_tier
FROM reported AS r
LEFT JOIN stg_tier_changes AS n ON n.src_customer_id = customer_id AND n.loyalty_tier IS NOT NULL
    AND effective_date > scd_start_date AND effective_date <= sale_date
GROUP BY sale_no, r.loyalty_tier, 1, 2, 3, 4
HAVING old_tier <> new_tier
