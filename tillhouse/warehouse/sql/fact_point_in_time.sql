SELECT
    src_txn_id AS sales_key, src_customer_id AS customer_id, sale_date, gross_revenue,
    loyalty_tier, scd_start_date, scd_end_date
FROM stg_sales
LEFT JOIN customer_versions AS v
    ON src_customer_id = v.customer_id AND sale_date >= scd_start_date AND sale_date < scd_end_date
