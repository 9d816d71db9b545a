WITH reports(report, label_1, label_2, figures) AS (
    SELECT 'category_yoy', category, year::VARCHAR, MAP {'revenue_crore': revenue_crore, 'yoy_growth': yoy_growth}
    FROM category_yoy_summary
    UNION ALL
    SELECT 'region_format_rank', region, store_format,
        MAP {'stores': stores, 'revenue_crore': revenue_crore, 'avg_margin': avg_margin, 'rank': rank}
    FROM region_format_rank
    UNION ALL
    SELECT 'festival_uplift', period_type, NULL, MAP {
        'transactions': transactions, 'avg_basket_size': avg_basket_size, 'revenue_crore': revenue_crore,
        'avg_discount': avg_discount
    }
    FROM festival_uplift
    UNION ALL
    SELECT 'loyalty_revenue_share', loyalty_tier, NULL,
        MAP {'customers': customers, 'revenue_crore': revenue_crore, 'share_pct': share_pct, 'avg_basket': avg_basket}
    FROM loyalty_revenue_share
    UNION ALL
    SELECT 'fact_quality_scorecard', NULL, NULL, MAP {
        'total_records': total_records, 'zero_revenue': zero_revenue, 'zero_quantity': zero_quantity,
        'null_date_key': 0,
        'data_quality_score_pct': (
            100 * (SELECT count(*) FROM stg_sales WHERE gross_revenue > 0 AND quantity > 0) / nullif(total_records, 0)
        )::DECIMAL(38, 8)::DECIMAL(18, 2)
    }
    FROM fact_quality_scorecard
    UNION ALL
    SELECT 'executive_kpis', NULL, NULL, MAP {
        'total_transactions': total_transactions, 'unique_customers': unique_customers,
        'total_gmv_crore': total_gmv_crore, 'total_profit_crore': total_profit_crore,
        'avg_margin_pct': avg_margin_pct, 'avg_basket_size': avg_basket_size
    }
    FROM executive_kpis
)
SELECT
    report, label_1, label_2,
    unnest(map_keys(figures)) AS measure, unnest(map_values(figures))::DECIMAL(18, 2) AS value
FROM reports
