-- Every staged sale with the defaulted fact's derived columns. The margin is cut after its third place, then rounded.
SELECT
    s.*,
    src_txn_id AS sales_key,
    ifnull(d.date_key, 20200101) AS date_key,
    ifnull((SELECT max(customer_key) FROM dim_customer_all WHERE customer_id = src_customer_id), 1) AS customer_key,
    ifnull((SELECT max(product_key) FROM dim_product_all WHERE product_id = src_product_id), 1) AS product_key,
    ifnull((SELECT max(store_key) FROM dim_store WHERE store_id = src_store_id), 1) AS store_key,
    ifnull(p.promotion_key, 1) AS promotion_key,
    if(
        gross_revenue > 0,
        (gross_profit * 100)::HUGEINT * 100000 // nullif(gross_revenue * 100, 0)::HUGEINT * 0.001,
        0
    )::DECIMAL(18, 2) AS profit_margin_pct,
    concat('BATCH_', strftime(sale_date, '%Y-%m')) AS etl_batch_id,
    row_number() OVER (
        ORDER BY src_txn_id, sale_date, sale_time, src_customer_id, src_product_id, src_store_id, s.promotion_name,
            quantity, unit_price, s.discount_pct, gross_revenue, standard_cost, gross_profit, payment_method,
            s.channel, return_flag, etl_load_date
    ) AS content_rank
FROM stg_sales AS s
LEFT JOIN dim_date AS d ON d.full_date = s.sale_date
LEFT JOIN dim_promotion AS p ON p.promotion_name = s.promotion_name
