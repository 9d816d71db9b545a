SELECT *, CASE WHEN avg_margin >= 30 THEN 'green' WHEN avg_margin >= 20 THEN 'yellow' ELSE 'red' END AS band
FROM category_performance
