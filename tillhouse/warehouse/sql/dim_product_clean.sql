SELECT * REPLACE (
    row_number() OVER (ORDER BY product_id, product_key) AS product_key,
    trim(product_name, ' ') AS product_name,
    trim(category, ' ') AS category,
    trim(subcategory, ' ') AS subcategory,
    trim(brand, ' ') AS brand
)
FROM dim_product_all
WHERE is_active = 1 AND product_id IS NOT NULL AND product_name IS NOT NULL
