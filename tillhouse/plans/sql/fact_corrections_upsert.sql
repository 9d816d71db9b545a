SELECT
    sales_key, sale_date, quantity, gross_revenue, gross_profit, return_flag, etl_load_date, etl_batch_id,
    CASE avg(ifnull(etl_load_date > DATE '2023-12-31', false)::INT) OVER (PARTITION BY sales_key)
        WHEN 0 THEN 'kept' WHEN 1 THEN 'inserted' ELSE 'updated'
    END AS merge_action
FROM keyed_sales
WHERE sales_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY etl_load_date DESC NULLS LAST, content_rank) = 1
