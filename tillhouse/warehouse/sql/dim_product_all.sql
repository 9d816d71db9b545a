SELECT
    row_number() OVER (ORDER BY feed_seq) AS product_key,
    src_product_id AS product_id,
    product_name, category, subcategory, brand, mrp, standard_cost,
    (((mrp - standard_cost) * 100)::HUGEINT * 100000 // nullif(mrp * 100, 0)::HUGEINT * 0.001)::DECIMAL(18, 2)
        AS standard_margin_pct,
    coalesce(label, 'Luxury') AS price_band,
    is_perishable, is_active, year(launch_date)::INT AS launch_year
FROM stg_products
LEFT JOIN price_bands ON mrp >= low AND mrp < high
