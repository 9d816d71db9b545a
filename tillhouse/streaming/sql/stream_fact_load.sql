SELECT COLUMNS('_key$'), sale_date, quantity, gross_revenue, gross_profit, return_flag, etl_batch_id
FROM (SELECT DISTINCT * EXCLUDE (etl_load_date, content_rank) FROM keyed_sales)
