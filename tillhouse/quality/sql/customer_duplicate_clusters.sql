WITH RECURSIVE held AS (
    SELECT
        src_customer_id AS id,
        'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM stg_customers
    UNION
    SELECT src_customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM stg_customers
), personal AS (
    SELECT * FROM held WHERE id IS NOT NULL AND length(contact) > 1 QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reached AS (
    SELECT src_customer_id AS customer_id, src_customer_id AS other FROM stg_customers WHERE src_customer_id IS NOT NULL
    UNION
    SELECT customer_id, b.id FROM reached JOIN personal AS a ON a.id = other JOIN personal AS b USING (contact)
)
SELECT customer_id, min(other) AS master_customer_id, count(*) AS cluster_size FROM reached GROUP BY ALL
