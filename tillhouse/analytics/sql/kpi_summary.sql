SELECT * EXCLUDE (return_rate) FROM report_kpis
