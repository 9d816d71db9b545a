SELECT *, (100 * moves / sum(moves) OVER (PARTITION BY year, from_tier))::DECIMAL(38, 8)::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT
        year(later.scd_start_date)::INT AS year, earlier.loyalty_tier AS from_tier, later.loyalty_tier AS to_tier,
        count(*) AS moves, count(DISTINCT customer_id) AS customers
    FROM customer_versions AS earlier
    JOIN customer_versions AS later USING (customer_id)
    WHERE later.scd_start_date = earlier.scd_end_date AND earlier.is_current = 0
    GROUP BY ALL
)
