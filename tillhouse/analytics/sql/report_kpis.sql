SELECT
    total_transactions AS txns, unique_customers AS customers, total_gmv_crore AS gmv_crore,
    total_profit_crore AS profit_crore, avg_margin_pct AS avg_margin, avg_basket_size AS avg_basket,
    return_rate_pct AS return_rate
FROM executive_kpis
