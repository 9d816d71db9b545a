WITH bought AS (
    SELECT DISTINCT
        src_store_id || '|' || src_customer_id || '|' || sale_date || '|' || sale_time AS visit,
        src_product_id AS product
    FROM stg_sales
    WHERE return_flag = 0 AND visit IS NOT NULL AND product IS NOT NULL
), counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS visits FROM bought)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS pair_visits, a.visits AS visits_a, b.visits AS visits_b,
    pair_visits / visits_a AS confidence_a_to_b,
    pair_visits / visits_b AS confidence_b_to_a,
    pair_visits * (SELECT count(DISTINCT visit) FROM bought) / (visits_a * visits_b) AS lift
FROM counted AS a
JOIN counted AS b ON a.visit = b.visit AND a.product < b.product
GROUP BY 1, 2, 4, 5
HAVING pair_visits >= 3
