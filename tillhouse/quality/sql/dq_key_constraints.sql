SELECT *
FROM (
    VALUES
    ('fact_sales', 'sales_key', 'primary_key', (SELECT count(*) - count(DISTINCT src_txn_id) FROM stg_sales)),
    ('dim_date', 'date_key', 'primary_key', 0),
    ('dim_customer', 'customer_key', 'primary_key', 0),
    ('dim_product', 'product_key', 'primary_key', 0),
    ('dim_store', 'store_key', 'primary_key', 0),
    ('dim_promotion', 'promotion_key', 'primary_key', 0),
    ('dim_date', 'full_date', 'not_null', 0),
    ('dim_customer', 'customer_id', 'not_null', (SELECT count(*) - count(src_customer_id) FROM stg_customers)),
    ('dim_product', 'product_id', 'not_null', (SELECT count(*) - count(src_product_id) FROM stg_products)),
    ('dim_store', 'store_id', 'not_null', (SELECT count(*) - count(src_store_id) FROM stg_stores))
) AS rules(table_name, column_name, rule, violations)
