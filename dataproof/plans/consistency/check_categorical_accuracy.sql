-- The replica's categories that differ from the truth.
SELECT *, 'mismatch' AS reason
FROM (
    SELECT
        user_id,
        unnest(['account_type', 'country']) AS column_name,
        unnest([replica.account_type, replica.country]) AS observed,
        unnest([truth.account_type, truth.country]) AS expected
    FROM user_replica AS replica JOIN app_users AS truth USING (user_id)
)
WHERE observed IS DISTINCT FROM expected
UNION ALL
SELECT user_id, NULL, NULL, NULL, 'no_truth' FROM user_replica ANTI JOIN app_users USING (user_id)
