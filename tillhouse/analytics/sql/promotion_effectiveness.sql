SELECT
    promotion_name, promotion_type, promotion_discount AS discount_pct,
    count(DISTINCT sales_key) AS transactions,
    sum(quantity)::BIGINT AS units_sold,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket_size,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin_pct,
    (100 * sum(return_flag) / count(*))::DECIMAL(38, 8)::DECIMAL(18, 2) AS return_rate_pct,
    (100 * avg(gross_revenue) / nullif(avg(avg(gross_revenue)) OVER (), 0))::DECIMAL(38, 8)::DECIMAL(18, 1)
        AS basket_index
FROM all_sales
GROUP BY 1, 2, 3
