SELECT
    'stg_sales' AS table_name,
    unnest(['src_txn_id', 'gross_revenue', 'sale_date']) AS column_name,
    count(*) - unnest([count(src_txn_id), count(gross_revenue), count(sale_date)]) AS null_count
FROM stg_sales
UNION ALL
SELECT 'stg_customers', 'src_customer_id', count(*) - count(src_customer_id) FROM stg_customers
