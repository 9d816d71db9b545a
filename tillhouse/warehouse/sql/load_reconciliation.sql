SELECT
    etl_batch_id,
    count(*) AS staged_rows,
    count(*) FILTER (reject_reason IS NULL) AS loaded_rows,
    count(reject_reason) AS rejected_rows,
    ifnull(sum(gross_revenue), 0)::DECIMAL(24, 2) AS staged_revenue,
    ifnull(sum(gross_revenue) FILTER (reject_reason IS NULL), 0)::DECIMAL(24, 2) AS loaded_revenue,
    ifnull(sum(gross_revenue) FILTER (reject_reason IS NOT NULL), 0)::DECIMAL(24, 2) AS rejected_revenue
FROM screened_sales
GROUP BY ALL
