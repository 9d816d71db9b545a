SELECT panel, label, value::DECIMAL(18, 3) AS value, band, avg_margin
FROM (
    SELECT 'category_margin_bands', category, revenue_crore, band, avg_margin FROM category_margin_bands
    UNION ALL SELECT 'kpi_cards', label, value, NULL, NULL FROM kpi_cards
    UNION ALL SELECT 'yearly_performance', year::VARCHAR, revenue_crore, NULL, avg_margin FROM yearly_performance
    UNION ALL SELECT 'monthly_revenue_bands', year_month, revenue_crore, band, NULL FROM monthly_revenue_bands
    UNION ALL SELECT 'region_performance', region, revenue_crore, NULL, NULL FROM region_performance
    UNION ALL SELECT 'promotion_discount_bands', promotion_name, revenue_crore, band, NULL FROM promotion_discount_bands
    UNION ALL SELECT 'loyalty_revenue_share', loyalty_tier, mix_pct, NULL, NULL FROM loyalty_revenue_share
    UNION ALL SELECT 'price_band_performance', price_band, revenue_crore, NULL, NULL FROM price_band_performance
    UNION ALL SELECT 'festival_uplift', period, avg_basket, NULL, NULL FROM festival_basket
) AS points(panel, label, value, band, avg_margin)
