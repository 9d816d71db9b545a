WITH days AS (SELECT sale_date, count(*) AS sales FROM stg_sales GROUP BY ALL)
SELECT
    min(sale_date) AS earliest_sale,
    max(sale_date) AS latest_sale,
    count(sale_date) AS distinct_dates,
    ifnull(sum(sales), 0)::BIGINT AS total_records,
    ifnull(sum(sales) FILTER (year(sale_date) < 2020), 0)::BIGINT AS pre_range_records,
    ifnull(sum(sales) FILTER (year(sale_date) > 2024), 0)::BIGINT AS post_range_records
FROM days
