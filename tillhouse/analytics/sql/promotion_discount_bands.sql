SELECT *, CASE WHEN discount_pct >= 40 THEN 'red' WHEN discount_pct >= 20 THEN 'yellow' ELSE 'green' END AS band
FROM promotion_performance
