SELECT
    lag_days,
    count(*) AS sale_rows,
    ifnull(sum(gross_revenue), 0)::DECIMAL(24, 2) AS revenue,
    (100 * max(arrived))::DECIMAL(38, 8)::DECIMAL(18, 2) AS arrived_pct
FROM (
    SELECT gross_revenue, (etl_load_date - sale_date)::INT AS lag_days, cume_dist() OVER (ORDER BY lag_days) AS arrived
    FROM stg_sales
    WHERE year(sale_date) BETWEEN 2020 AND 2024 AND etl_load_date IS NOT NULL
)
GROUP BY ALL
