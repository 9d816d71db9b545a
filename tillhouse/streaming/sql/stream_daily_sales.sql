SELECT
    full_date, region,
    count(*) AS sale_rows,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
    sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
    sum(return_flag)::BIGINT AS "returns"
FROM all_sales
GROUP BY ALL
