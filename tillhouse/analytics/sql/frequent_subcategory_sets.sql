WITH RECURSIVE bought AS (
    SELECT DISTINCT
        src_store_id || '|' || src_customer_id || '|' || sale_date || '|' || sale_time AS visit, subcategory
    FROM keyed_sales
    JOIN dim_product_all USING (product_key)
    WHERE return_flag = 0 AND visit IS NOT NULL AND subcategory IS NOT NULL
), overall AS (
    SELECT count(DISTINCT visit) AS all_visits FROM bought
), grown AS (
    SELECT DISTINCT visit, []::VARCHAR[] AS members FROM bought
    UNION ALL
    SELECT visit, list_append(members, subcategory)
    FROM grown
    JOIN bought USING (visit)
    WHERE len(members) = 0 OR subcategory > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, subcategory) >= (SELECT greatest(0.002 * all_visits, 5) FROM overall)
)
SELECT
    members AS subcategories, len(members)::INT AS set_size, count(*) AS visits,
    visits / (SELECT all_visits FROM overall) AS support
FROM grown
WHERE len(members) > 0
GROUP BY members
