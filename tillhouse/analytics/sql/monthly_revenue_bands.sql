SELECT * EXCLUDE (thousandths),
    CASE
        WHEN thousandths >= quantile_cont(thousandths, 0.75) OVER () THEN 'green'
        WHEN thousandths >= quantile_cont(thousandths, 0.5) OVER () THEN 'yellow'
        ELSE 'red'
    END AS band
FROM (SELECT *, (revenue_crore * 1000)::BIGINT AS thousandths FROM monthly_trend)
