SELECT
    period_type AS period,
    (SELECT count(*) FROM net_sales WHERE is_festival_month = f.is_festival_month) AS txns,
    avg_basket_size AS avg_basket, revenue_crore, avg_discount
FROM festival_uplift AS f
