SELECT position, result_name, row_count, control_total::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 1, 'category_quarter_revenue', count(*), sum(revenue_crore) FROM category_quarter_revenue
    UNION ALL SELECT 2, 'store_rank_in_region', count(*), sum(revenue_crore) FROM store_rank_in_region
    UNION ALL SELECT 3, 'customer_segments', count(*), sum(revenue_crore) FROM customer_segments
    UNION ALL SELECT 4, 'promotion_effectiveness', count(*), sum(revenue_crore) FROM promotion_effectiveness
    UNION ALL SELECT 5, 'category_yoy', count(*), sum(revenue_crore) FROM category_yoy
    UNION ALL SELECT 6, 'monthly_rolling_ytd', count(*), NULL FROM monthly_rolling_ytd
    UNION ALL SELECT 7, 'category_affinity', count(*), NULL FROM category_affinity
    UNION ALL SELECT 8, 'festival_uplift', count(*), sum(revenue_crore) FROM festival_uplift
    UNION ALL SELECT 9, 'weekday_performance', count(*), sum(revenue_crore) FROM weekday_performance
    UNION ALL SELECT 10, 'scd_version_history', count(*), NULL FROM scd_version_history
    UNION ALL SELECT 11, 'scd_audit', count(*), NULL FROM scd_audit
    UNION ALL SELECT 12, 'batch_lineage', count(*), sum(revenue_crore) FROM batch_lineage
    UNION ALL SELECT 13, 'fact_quality_scorecard', count(*), NULL FROM fact_quality_scorecard
    UNION ALL SELECT 14, 'executive_kpis', count(*), NULL FROM executive_kpis
    UNION ALL SELECT 15, 'top_stores', count(*), sum(revenue_crore) FROM top_stores
    UNION ALL SELECT 16, 'price_band_category', count(*), sum(revenue_crore) FROM price_band_category
) AS results(position, result_name, row_count, control_total)
