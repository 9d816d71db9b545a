SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d::DATE AS full_date,
    dayname(d) AS day_of_week,
    isodow(d)::INT AS day_of_week_num,
    day(d)::INT AS day_of_month,
    dayofyear(d)::INT AS day_of_year,
    week(d)::INT AS week_of_year,
    month(d)::INT AS month_num,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_short,
    'Q' || quarter(d) AS quarter,
    quarter(d)::INT AS quarter_num,
    year(d)::INT AS year,
    strftime(d, '%Y-%m') AS year_month,
    (isodow(d) IN (6, 7))::INT AS is_weekend,
    (day(d) = 1)::INT AS is_month_start,
    (day(d + INTERVAL 1 DAY) = 1)::INT AS is_month_end,
    (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year,
    'FQ' || ((month(d) + 8) % 12 // 3 + 1) AS fiscal_quarter,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season,
    (month(d) IN (10, 11))::INT AS is_festival_month
FROM generate_series(DATE '2020-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(d)
