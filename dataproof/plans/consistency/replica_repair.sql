-- The change that each user of the replica needs.
WITH outdated AS (SELECT * EXCLUDE (synced_at) FROM user_replica EXCEPT FROM app_users),
counted AS (
    SELECT
        user_id,
        count(*) FILTER (side = 'replica') AS rows_before,
        count(*) FILTER (side = 'source') AS rows_after
    FROM (
        SELECT user_id, 'source' AS side FROM app_users
        UNION ALL
        SELECT user_id, 'replica' FROM user_replica
    )
    GROUP BY user_id
)
SELECT * FROM (
    SELECT
        user_id,
        CASE
            WHEN rows_before = 0 THEN 'insert'
            WHEN rows_after = 0 THEN 'delete'
            WHEN user_id IN (SELECT user_id FROM outdated) THEN 'update'
            WHEN rows_before > 1 THEN 'deduplicate'
        END AS action,
        rows_before,
        rows_after
    FROM counted
)
WHERE action IS NOT NULL
