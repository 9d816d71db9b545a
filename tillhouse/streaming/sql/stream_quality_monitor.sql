SELECT
    etl_load_date,
    count(*) AS total_records,
    count(*) - count(src_txn_id) AS null_txn_id,
    count(*) - count(gross_revenue) AS null_revenue,
    count(*) - count(sale_date) AS null_sale_date,
    count(*) FILTER (gross_revenue < 0) AS negative_revenue,
    count(*) - count(listed) AS orphan_sales,
    count(*) FILTER (year(sale_date) NOT BETWEEN 2020 AND 2024) AS date_out_of_range,
    (max(etl_load_date - sale_date) FILTER (year(sale_date) BETWEEN 2020 AND 2024))::INT AS max_lag_days
FROM stg_sales
LEFT JOIN (SELECT DISTINCT src_customer_id AS listed FROM stg_customers) ON listed = src_customer_id
GROUP BY ALL
