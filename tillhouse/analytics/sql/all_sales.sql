-- The defaulted fact with the dimension attributes that reports group by.
-- DuckDB divides in floating point. Reports cast a quotient to eight places first, which restores exact ties.
SELECT
    f.*, d.* EXCLUDE (date_key), c.loyalty_tier, c.age_group, c.income_bracket, p.category, p.subcategory, p.price_band,
    s.store_name, s.store_format, s.city, s.state, s.store_tier, s.region, s.area_sqft,
    m.promotion_name, m.promotion_type, m.discount_pct AS promotion_discount
FROM fact_sales_defaulted AS f
LEFT JOIN dim_date AS d USING (date_key)
LEFT JOIN dim_customer_all AS c USING (customer_key)
LEFT JOIN dim_product_all AS p USING (product_key)
LEFT JOIN dim_store AS s USING (store_key)
LEFT JOIN dim_promotion AS m USING (promotion_key)
