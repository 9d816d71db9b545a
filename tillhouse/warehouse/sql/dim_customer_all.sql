SELECT
    row_number() OVER (ORDER BY feed_seq) AS customer_key,
    src_customer_id AS customer_id,
    full_name, gender, age, coalesce(label, '55+') AS age_group, city, state, pincode, loyalty_tier,
    annual_income_bracket AS income_bracket,
    year(registration_date)::INT AS registration_year,
    is_active, registration_date AS scd_start_date, DATE '9999-12-31' AS scd_end_date, 1 AS is_current
FROM (SELECT *, floor((DATE '2024-12-31' - dob) / 365)::INT AS age FROM stg_customers)
LEFT JOIN age_groups ON age BETWEEN youngest AND oldest
