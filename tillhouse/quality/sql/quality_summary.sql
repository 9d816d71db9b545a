SELECT
    total_records, zero_revenue AS bad_revenue, zero_quantity AS bad_quantity, null_date_key,
    data_quality_score_pct AS quality_score_pct
FROM fact_quality_scorecard
