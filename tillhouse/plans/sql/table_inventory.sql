SELECT *
FROM (
    VALUES
    ('stg_sales', 'staging', (SELECT count(*) FROM stg_sales)),
    ('stg_customers', 'staging', (SELECT count(*) FROM stg_customers)),
    ('stg_products', 'staging', (SELECT count(*) FROM stg_products)),
    ('stg_stores', 'staging', (SELECT count(*) FROM stg_stores)),
    ('dim_date', 'dimensions', (SELECT count(*) FROM dim_date)),
    ('dim_customer', 'dimensions', (SELECT count(*) FROM dim_customer_all)),
    ('dim_product', 'dimensions', (SELECT count(*) FROM dim_product_all)),
    ('dim_store', 'dimensions', (SELECT count(*) FROM dim_store)),
    ('dim_promotion', 'dimensions', (SELECT count(*) FROM dim_promotion)),
    ('fact_sales', 'facts', (SELECT count(*) FROM fact_sales_defaulted))
) AS sizes(table_name, layer, row_count)
