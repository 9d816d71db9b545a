SELECT count(*) AS orphan_sales FROM stg_sales ANTI JOIN stg_customers USING (src_customer_id)
