SELECT
    unnest(range(1, 8))::INT AS position,
    unnest(['Total GMV', 'Total Profit', 'Avg Margin', 'Customers', 'Transactions', 'Avg Basket', 'Return Rate'])
        AS label,
    unnest([gmv_crore, profit_crore, avg_margin, customers, txns, avg_basket, return_rate])::DECIMAL(18, 2) AS value
FROM report_kpis
