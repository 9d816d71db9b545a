WITH counted AS (
    SELECT
        unnest([
            'null_txn_id', 'null_revenue', 'null_sale_date', 'duplicate_txn_id', 'negative_revenue', 'orphan_sales',
            'date_out_of_range'
        ]) AS check_name,
        unnest([
            count(*) - count(src_txn_id),
            count(*) - count(gross_revenue),
            count(*) - count(sale_date),
            count(src_txn_id) - count(DISTINCT src_txn_id),
            count(*) FILTER (gross_revenue < 0),
            (SELECT orphan_sales FROM dq_orphan_sales),
            count(*) FILTER (year(sale_date) NOT BETWEEN 2020 AND 2024)
        ]) AS violations,
        count(*) AS rows_checked
    FROM stg_sales
    UNION ALL
    SELECT 'null_customer_id', count(*) - count(src_customer_id), count(*) FROM stg_customers
)
SELECT *, 100 * violations <= rows_checked AS passed, bool_and(passed) OVER () AS load_allowed FROM counted
