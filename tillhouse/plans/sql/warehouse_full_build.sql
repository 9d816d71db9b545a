SELECT * FROM table_inventory LEFT JOIN load_totals ON table_name = 'fact_sales'
