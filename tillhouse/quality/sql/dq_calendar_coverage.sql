SELECT d.*, count(sale_date) AS sale_rows, count(DISTINCT src_store_id) AS reporting_stores
FROM dim_date AS d
LEFT JOIN stg_sales ON sale_date = full_date
GROUP BY ALL
