SELECT
    full_date, year, month_name, quarter, is_weekend, is_festival_month,
    count(DISTINCT sales_key) AS transactions,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue,
    sum(gross_profit)::DECIMAL(24, 2) AS gross_profit,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin_pct,
    sum(return_flag)::BIGINT AS "returns"
FROM all_sales
GROUP BY ALL
