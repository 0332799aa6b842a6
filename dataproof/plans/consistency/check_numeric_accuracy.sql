-- The replica's balances that are more than a cent from the truth.
SELECT
    replica.user_id,
    replica.balance AS observed,
    truth.balance AS expected,
    (replica.balance::DECIMAL(19, 2) - truth.balance)::DECIMAL(19, 2) AS difference,
    CASE
        WHEN truth.user_id IS NULL THEN 'no_truth'
        WHEN (observed IS NULL) <> (expected IS NULL) THEN 'one_sided'
        WHEN abs(difference) > 0.01 THEN 'too_far'
    END AS reason
FROM user_replica AS replica LEFT JOIN app_users AS truth ON replica.user_id = truth.user_id
WHERE reason IS NOT NULL
