SELECT name || '_key' AS column_name, 'dim_' || name AS parent_table, violations, missed - violations AS null_references
FROM (
    SELECT 'date' AS name, count(sale_date) AS violations, count(*) AS missed
    FROM stg_sales ANTI JOIN dim_date ON sale_date = full_date
    UNION ALL
    SELECT 'customer', count(src_customer_id), count(*) FROM stg_sales ANTI JOIN stg_customers USING (src_customer_id)
    UNION ALL
    SELECT 'product', count(src_product_id), count(*) FROM stg_sales ANTI JOIN stg_products USING (src_product_id)
    UNION ALL
    SELECT 'store', count(src_store_id), count(*) FROM stg_sales ANTI JOIN stg_stores USING (src_store_id)
    UNION ALL
    SELECT 'promotion', count(promotion_name), count(*) FROM stg_sales ANTI JOIN stg_promotions USING (promotion_name)
)
