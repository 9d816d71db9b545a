WITH last_rows AS (
    SELECT
        src_product_id AS product_id,
        ifnull(etl_load_date > DATE '2021-12-31', false) AS is_second,
        struct_pack(product_name, category, mrp, is_active) AS content
    FROM stg_products
    WHERE src_product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, is_second ORDER BY feed_seq DESC) = 1
), merged AS (
    SELECT
        product_id, bool_and(is_second) AS is_new, count(DISTINCT content) AS forms, arg_max(content, is_second) AS kept
    FROM last_rows
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY is_new, product_id) AS product_key,
    product_id, kept.*, coalesce(label, 'Luxury') AS price_band,
    CASE WHEN is_new THEN 'inserted' WHEN forms > 1 THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM merged
LEFT JOIN price_bands ON kept.mrp >= low AND kept.mrp < high
