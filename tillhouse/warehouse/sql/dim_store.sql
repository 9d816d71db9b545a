SELECT
    row_number() OVER (ORDER BY feed_seq) AS store_key,
    src_store_id AS store_id,
    store_name, store_format, city, state, store_tier,
    CASE
        WHEN state IN ('Maharashtra', 'Gujarat', 'Rajasthan') THEN 'West'
        WHEN state IN ('Karnataka', 'Tamil Nadu', 'Telangana', 'Kerala') THEN 'South'
        WHEN state IN ('Delhi', 'Uttar Pradesh') THEN 'North'
        ELSE 'East'
    END AS region,
    area_sqft, year(opening_date)::INT AS opening_year, staff_count, monthly_rent_lakh, has_parking, is_active
FROM stg_stores
