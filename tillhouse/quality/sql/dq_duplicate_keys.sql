SELECT DISTINCT src_txn_id, count(*) OVER (PARTITION BY src_txn_id) AS duplicate_count
FROM stg_sales
QUALIFY duplicate_count >= 2
