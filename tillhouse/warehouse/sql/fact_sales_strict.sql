SELECT
    COLUMNS('_key$'), sale_date, sale_time, payment_method, channel, quantity, unit_price, discount_pct,
    gross_revenue, standard_cost, gross_profit, profit_margin_pct, return_flag, etl_batch_id,
    DATE '2025-03-01' AS etl_load_date
FROM screened_sales
WHERE reject_reason IS NULL
