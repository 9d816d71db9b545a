SELECT
    row_number() OVER (ORDER BY feed_seq) AS promotion_key,
    promotion_name, promotion_type, discount_pct, (promotion_name <> 'No Promotion')::INT AS is_active_promo, channel
FROM stg_promotions
WHERE feed_seq IN (SELECT min(feed_seq) FROM stg_promotions GROUP BY promotion_name)
