SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count FROM customer_versions
