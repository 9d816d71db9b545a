SELECT
    etl_batch_id, store_key, count(*) AS row_count, min(date_key) AS min_date_key, max(date_key) AS max_date_key,
    sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
FROM keyed_sales
GROUP BY ALL
