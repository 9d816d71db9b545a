SELECT
    is_festival_month,
    ['Regular Month', 'Festival Month'][is_festival_month + 1] AS period_type,
    count(DISTINCT sales_key) AS transactions,
    count(DISTINCT customer_key) AS unique_customers,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket_size,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS revenue_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin,
    avg(discount_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_discount
FROM net_sales
GROUP BY ALL
