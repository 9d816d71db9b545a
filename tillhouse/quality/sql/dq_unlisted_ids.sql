SELECT
    parent_table, source_id,
    count(*) AS sale_rows,
    ifnull(sum(gross_revenue), 0)::DECIMAL(24, 2) AS revenue,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale
FROM (
    SELECT 'dim_customer' AS parent_table, src_customer_id::VARCHAR AS source_id, *
    FROM stg_sales ANTI JOIN stg_customers USING (src_customer_id)
    UNION ALL
    SELECT 'dim_product', src_product_id::VARCHAR, * FROM stg_sales ANTI JOIN stg_products USING (src_product_id)
    UNION ALL
    SELECT 'dim_store', src_store_id::VARCHAR, * FROM stg_sales ANTI JOIN stg_stores USING (src_store_id)
    UNION ALL
    SELECT 'dim_promotion', promotion_name, * FROM stg_sales ANTI JOIN stg_promotions USING (promotion_name)
)
WHERE source_id IS NOT NULL
GROUP BY ALL
