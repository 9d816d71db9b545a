-- Every staged sale with the strict load's keys, and a reject_reason unless it loads.
WITH screened AS (
    SELECT *,
        CASE
            WHEN src_txn_id IS NULL THEN 'null_id'
            WHEN ifnull(gross_revenue, 0) <= 0 THEN 'bad_revenue'
            WHEN ifnull(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN ifnull(year(sale_date), 0) NOT BETWEEN 2020 AND 2024 THEN 'bad_date'
            WHEN customer_key IS NULL THEN 'no_customer'
            WHEN product_key IS NULL THEN 'no_product'
            WHEN (src_store_id IN (SELECT store_id FROM dim_store)) IS NOT TRUE THEN 'no_store'
            WHEN (promotion_name IN (SELECT promotion_name FROM stg_promotions)) IS NOT TRUE THEN 'no_promotion'
        END AS fault
    FROM (
        SELECT * REPLACE (
            (SELECT max(customer_key) FROM dim_customer_clean WHERE customer_id = src_customer_id) AS customer_key,
            (SELECT max(product_key) FROM dim_product_clean WHERE product_id = src_product_id) AS product_key
        )
        FROM keyed_sales
    )
)
SELECT *,
    coalesce(
        fault,
        if(row_number() OVER (PARTITION BY src_txn_id, fault ORDER BY etl_load_date, content_rank) > 1, 'repeat', NULL)
    ) AS reject_reason
FROM screened
