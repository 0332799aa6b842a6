-- The results that change a check's verdict.
SELECT
    result_id, asset_key, check_name, severity, evaluated_at::TIMESTAMP AS evaluated_at,
    if(passed, 'recovered', 'failing') AS alert
FROM (SELECT DISTINCT * FROM check_history)
QUALIFY passed <> lag(passed, 1, true)
    OVER (PARTITION BY asset_key, check_name ORDER BY evaluated_at, result_id)
