-- Per sign-up month, whether both tables hold the same rows.
WITH replica AS (SELECT * EXCLUDE (synced_at) FROM user_replica),
tagged AS (
    SELECT signed_up_at, 'source' AS tag FROM app_users
    UNION ALL
    SELECT signed_up_at, 'target' FROM replica
    UNION ALL
    SELECT signed_up_at, 'differs' FROM (FROM app_users EXCEPT ALL FROM replica)
    UNION ALL
    SELECT signed_up_at, 'differs' FROM (FROM replica EXCEPT ALL FROM app_users)
)
SELECT
    date_trunc('month', signed_up_at)::DATE AS signup_month,
    count(*) FILTER (tag = 'source') AS source_rows,
    count(*) FILTER (tag = 'target') AS target_rows,
    source_rows = target_rows AS counts_match,
    bool_and(tag <> 'differs') AS contents_match
FROM tagged
GROUP BY signup_month
