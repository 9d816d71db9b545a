SELECT count(*) FILTER (gross_revenue < 0) AS negative_revenue_count FROM stg_sales
