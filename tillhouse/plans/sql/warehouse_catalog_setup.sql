SELECT layer, table_name AS object_name, 'table' AS object_type, column_count, row_count
FROM table_inventory
JOIN (
    VALUES ('stg_sales', 17), ('stg_customers', 14), ('stg_products', 14), ('stg_stores', 14), ('dim_date', 21),
    ('dim_customer', 16), ('dim_product', 13), ('dim_store', 14), ('dim_promotion', 6), ('fact_sales', 20)
) AS widths(table_name, column_count) USING (table_name)
UNION ALL
SELECT 'analytics', 'v_daily_sales', 'view', 12, count(*) FROM v_daily_sales
UNION ALL
SELECT 'analytics', 'v_category_performance', 'view', 8, count(*) FROM v_category_performance
UNION ALL
SELECT 'analytics', 'v_store_performance', 'view', 12, count(*) FROM v_store_performance
