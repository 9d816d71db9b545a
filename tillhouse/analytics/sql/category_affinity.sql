WITH sold AS (SELECT store_key, date_key, category, sum(gross_revenue) AS revenue FROM net_sales GROUP BY ALL)
SELECT
    category_a, category_b,
    count(*) AS co_occurrence_days,
    (avg(revenue_a + revenue_b) / 10000)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_combined_rev_lac
FROM sold AS a(store_key, date_key, category_a, revenue_a)
NATURAL JOIN sold AS b(store_key, date_key, category_b, revenue_b)
WHERE category_a < category_b
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 15
