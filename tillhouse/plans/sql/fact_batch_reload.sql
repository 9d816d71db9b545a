WITH marked AS (
    SELECT *,
        etl_batch_id IN ('BATCH_2024-10', 'BATCH_2024-11', 'BATCH_2024-12') AS reloaded,
        ifnull(etl_load_date <= DATE '2024-11-15', true) AS was_stored
    FROM keyed_sales
)
SELECT
    etl_batch_id, reloaded,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) AS rows_after,
    ifnull(sum(gross_revenue) FILTER (was_stored), 0)::DECIMAL(24, 2) AS revenue_before,
    ifnull(sum(gross_revenue), 0)::DECIMAL(24, 2) AS revenue_after
FROM marked
WHERE reloaded OR was_stored
GROUP BY ALL
