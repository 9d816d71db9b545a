SELECT * EXCLUDE (
    sales_key, date_key, customer_key, product_key, store_key, promotion_key,
    profit_margin_pct, etl_batch_id, content_rank, fault
)
FROM screened_sales
WHERE reject_reason IS NOT NULL
