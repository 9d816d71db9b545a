SELECT
    etl_batch_id,
    (row_number() OVER (ORDER BY etl_batch_id))::INT AS batch_no,
    count(*) AS records_loaded,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    min(sale_date) AS earliest_sale,
    max(sale_date) AS latest_sale,
    count(*) FILTER (return_flag = 1) AS "returns"
FROM keyed_sales
GROUP BY 1
