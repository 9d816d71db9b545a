WITH earned AS (
    SELECT
        src_product_id AS product_id, category,
        (
            SELECT coalesce(sum(gross_revenue), 0)::DECIMAL(24, 2) FROM stg_sales AS s
            WHERE s.src_product_id = p.src_product_id AND return_flag = 0 AND gross_revenue > 0
        ) AS revenue
    FROM stg_products AS p
    WHERE src_product_id IS NOT NULL
    QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY src_product_id)
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS whole
    FROM earned
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, category, revenue, position,
    (100 * so_far / nullif(whole, 0))::DECIMAL(38, 8)::DECIMAL(18, 2) AS cumulative_share_pct,
    CASE WHEN so_far - revenue < 0.80 * whole THEN 'A' WHEN so_far - revenue < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
