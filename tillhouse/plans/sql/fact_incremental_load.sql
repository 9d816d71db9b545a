SELECT
    sales_key,
    1 + (etl_load_date > DATE '2023-12-31')::INT + (etl_load_date > DATE '2024-06-30')::INT AS run_no,
    date_key, customer_key, product_key, store_key, promotion_key, quantity, gross_revenue, etl_load_date
FROM keyed_sales
WHERE sales_key IS NOT NULL AND etl_load_date <= DATE '2025-03-01'
QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY etl_load_date, content_rank) = 1
