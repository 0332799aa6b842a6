-- One check in each quality dimension.
WITH results (dimension, asset_key, total_count, failed_count) AS (
    SELECT 'timeliness', 'course_reviews', count(*),
        count(*) FILTER (loaded_at > created_at + INTERVAL 1 HOUR)
    FROM course_reviews
    UNION ALL
    SELECT 'completeness', 'app_users', count(*),
        count(*) FILTER (first_name IS NULL OR last_name IS NULL OR email IS NULL)
    FROM app_users
    UNION ALL
    SELECT 'accuracy', 'user_replica', count(*),
        count(*) FILTER (b.user_id IS NULL OR a.account_type IS DISTINCT FROM b.account_type)
    FROM user_replica AS a LEFT JOIN app_users AS b ON a.user_id = b.user_id
    UNION ALL
    SELECT 'validity', 'app_users', count(*),
        count(*) FILTER (account_type NOT IN ('checking', 'savings'))
    FROM app_users
    UNION ALL
    SELECT 'consistency', 'ledger_entries', count(*), count(DISTINCT tx_id) FILTER (tx_id NOT IN (
        SELECT tx_id FROM ledger_entries WHERE ledger = 'internal'
        INTERSECT
        SELECT tx_id FROM ledger_entries WHERE ledger = 'chain'
    ))
    FROM ledger_entries
    UNION ALL
    SELECT 'uniqueness', 'courses', count(*), count(DISTINCT sku) FILTER (holders > 1)
    FROM (SELECT sku, count(*) OVER (PARTITION BY sku) AS holders FROM courses)
)
SELECT *, failed_count = 0 AS passed FROM results
