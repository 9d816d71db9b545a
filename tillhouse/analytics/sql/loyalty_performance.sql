SELECT loyalty_tier, customers, revenue_crore, avg_basket FROM loyalty_revenue_share
