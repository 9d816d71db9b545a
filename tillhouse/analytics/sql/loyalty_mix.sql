SELECT loyalty_tier, revenue_crore, mix_pct FROM loyalty_revenue_share
