SELECT
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 1) AS gmv_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 1) AS profit_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 1) AS avg_margin
FROM keyed_sales
