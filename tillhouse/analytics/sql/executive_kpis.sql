SELECT
    count(DISTINCT sales_key) AS total_transactions,
    count(DISTINCT customer_key) AS unique_customers,
    count(DISTINCT store_key) AS active_stores,
    count(DISTINCT product_key) AS products_sold,
    (sum(gross_revenue) * 0.0000001)::DECIMAL(18, 2) AS total_gmv_crore,
    (sum(gross_profit) * 0.0000001)::DECIMAL(18, 2) AS total_profit_crore,
    avg(profit_margin_pct)::DECIMAL(38, 8)::DECIMAL(18, 2) AS avg_margin_pct,
    avg(gross_revenue)::DECIMAL(38, 8)::DECIMAL(18, 0) AS avg_basket_size,
    sum(return_flag)::BIGINT AS total_returns,
    (100 * sum(return_flag) / count(*))::DECIMAL(38, 8)::DECIMAL(18, 2) AS return_rate_pct,
    (SELECT sum(return_flag)::BIGINT FROM stg_sales) AS all_returns,
    (SELECT (100 * sum(return_flag) / count(*))::DECIMAL(38, 8)::DECIMAL(18, 2) FROM stg_sales) AS all_return_rate_pct
FROM net_sales
