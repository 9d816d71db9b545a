SELECT
    grouping(fiscal_year, category, store_format, channel)::INT AS rolled_up,
    fiscal_year, category, store_format, channel,
    count(*) AS sale_rows,
    count(DISTINCT customer_key) AS customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
    sum(gross_profit)::DECIMAL(24, 2) AS gross_profit
FROM net_sales
GROUP BY CUBE (fiscal_year, category, store_format, channel)
HAVING count(*) > 0
