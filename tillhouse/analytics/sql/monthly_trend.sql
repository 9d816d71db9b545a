SELECT year_month, year, month_num, (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 3) AS revenue_crore
FROM net_sales
GROUP BY ALL
