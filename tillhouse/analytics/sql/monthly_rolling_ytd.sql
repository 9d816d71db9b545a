SELECT
    year_month,
    revenue_crore AS monthly_revenue,
    (avg(revenue_crore) OVER (ORDER BY year_month ROWS 2 PRECEDING))::DECIMAL(38, 8)::DECIMAL(18, 3) AS rolling_3m_avg,
    (SELECT sum(revenue_crore) FROM monthly_trend WHERE year = m.year AND month_num <= m.month_num)::DECIMAL(18, 2)
        AS ytd_revenue
FROM monthly_trend AS m
