-- The rows that one table holds more often than the other.
WITH replica AS (SELECT * EXCLUDE (synced_at) FROM user_replica)
SELECT * REPLACE (signed_up_at::TIMESTAMP AS signed_up_at), count(*) AS surplus
FROM (
    SELECT *, 'source' AS side FROM (FROM app_users EXCEPT ALL FROM replica)
    UNION ALL
    SELECT *, 'replica' FROM (FROM replica EXCEPT ALL FROM app_users)
)
GROUP BY ALL
