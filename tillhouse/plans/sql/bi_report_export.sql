SELECT sheet, dataset, row_count, control_total::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'Executive Summary', 'kpi_cards', count(*), NULL FROM kpi_cards
    UNION ALL SELECT 'Executive Summary', 'yearly_performance', count(*), sum(revenue_crore) FROM yearly_performance
    UNION ALL SELECT 'Category Analytics', 'category_margin_bands', count(*), sum(revenue_crore)
        FROM category_margin_bands
    UNION ALL SELECT 'Region and Store', 'region_performance', count(*), sum(revenue_crore) FROM region_performance
    UNION ALL SELECT 'Region and Store', 'top_stores_report', count(*), sum(revenue_crore) FROM top_stores_report
    UNION ALL SELECT 'Promotion Analytics', 'promotion_discount_bands', count(*), sum(revenue_crore)
        FROM promotion_discount_bands
    UNION ALL SELECT 'DWH Schema Info', 'schema_info', 6, NULL
) AS datasets(sheet, dataset, row_count, control_total)
