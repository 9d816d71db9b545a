SELECT * FROM all_sales WHERE return_flag = 0
