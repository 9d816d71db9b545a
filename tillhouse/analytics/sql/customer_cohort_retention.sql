WITH purchases AS (
    SELECT
        src_customer_id, gross_revenue,
        date_trunc('month', sale_date) AS month,
        min(date_trunc('month', sale_date)) OVER (PARTITION BY src_customer_id) AS cohort
    FROM stg_sales
    WHERE return_flag = 0
        AND year(sale_date) BETWEEN 2020 AND 2024
        AND src_customer_id IN (SELECT src_customer_id FROM stg_customers)
), cohorts AS (
    SELECT cohort, count(DISTINCT src_customer_id) AS cohort_size FROM purchases GROUP BY cohort
), followed AS (
    SELECT *, unnest(generate_series(cohort, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month FROM cohorts
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INT AS months_since,
    cohort_size,
    count(DISTINCT src_customer_id) AS active_customers,
    (100 * active_customers / cohort_size)::DECIMAL(38, 8)::DECIMAL(18, 2) AS retention_pct,
    coalesce(sum(gross_revenue), 0)::DECIMAL(24, 2) AS revenue
FROM followed
LEFT JOIN purchases USING (cohort, month)
GROUP BY cohort, month, cohort_size
