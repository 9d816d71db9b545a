WITH tidied AS (
    SELECT * REPLACE (
            trim(full_name, ' ') AS full_name,
            trim(city, ' ') AS city,
            trim(state, ' ') AS state,
            upper(gender) AS gender,
            ifnull(loyalty_tier, 'Bronze') AS loyalty_tier
        ),
        (2025 - year(dob))::INT AS age
    FROM stg_customers
    WHERE is_active = 1 AND src_customer_id IS NOT NULL AND full_name IS NOT NULL
)
SELECT
    row_number() OVER (ORDER BY src_customer_id, feed_seq) AS customer_key,
    src_customer_id AS customer_id,
    full_name, gender, age, coalesce(label, '55+') AS age_group, city, state, pincode, loyalty_tier,
    ifnull(annual_income_bracket, 'Unknown') AS income_bracket,
    year(registration_date)::INT AS registration_year,
    is_active, registration_date AS scd_start_date, DATE '9999-12-31' AS scd_end_date, 1 AS is_current
FROM tidied
LEFT JOIN age_groups ON age BETWEEN youngest AND oldest
