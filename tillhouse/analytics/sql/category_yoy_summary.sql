SELECT * EXCLUDE (profit_crore, prev_year) FROM category_yoy ORDER BY category NULLS LAST, year LIMIT 20
