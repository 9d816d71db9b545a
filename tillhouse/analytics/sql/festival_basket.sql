SELECT split_part(period, ' ', 1) AS period, avg_basket, revenue_crore, avg_discount FROM festival_summary
