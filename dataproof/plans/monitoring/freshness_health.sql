-- Each asset's health once its daily freshness verdicts count as the results of a check.
WITH due AS (
    SELECT asset_key, noon, to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS allowed
    FROM assets,
        generate_series(TIMESTAMP '2023-12-04 12:00', TIMESTAMP '2024-01-30 12:00', INTERVAL 1 DAY)
            AS days (noon)
    WHERE noon >= created_at
),
verdicts AS (
    SELECT asset_key, noon, EXISTS (
        FROM asset_events AS e
        WHERE e.asset_key = due.asset_key AND event_type = 'materialized'
            AND event_time BETWEEN noon - allowed AND noon
    ) AS passed
    FROM due
),
freshness AS (
    SELECT asset_key, arg_max(passed, noon) AS fresh,
        count(*) FILTER (NOT passed AND passed_before) AS stale_alerts
    FROM (
        SELECT *, lag(passed, 1, true) OVER (PARTITION BY asset_key ORDER BY noon) AS passed_before
        FROM verdicts
    )
    GROUP BY asset_key
),
history AS (
    SELECT *, row_number() OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at DESC, result_id DESC
    ) = 1 AS is_current
    FROM (
        SELECT DISTINCT asset_key, check_name, evaluated_at, result_id, severity, passed
        FROM check_history
        UNION ALL
        SELECT asset_key, NULL, noon, 0, 'ERROR', passed FROM verdicts
    )
),
health AS (
    SELECT asset_key, count(passed) AS results, count(*) FILTER (passed) AS passed_results,
        CASE
            WHEN count(passed) = 0 THEN 'unknown'
            WHEN bool_or(is_current AND NOT passed AND severity = 'ERROR') THEN 'unhealthy'
            WHEN bool_or(is_current AND NOT passed) THEN 'warning'
            ELSE 'healthy'
        END AS status
    FROM assets LEFT JOIN history USING (asset_key)
    GROUP BY asset_key
)
SELECT asset_key, fresh, ifnull(stale_alerts, 0) AS stale_alerts, results, passed_results, status, (
    SELECT count(*) FROM health AS parent
    WHERE parent.status = 'unhealthy' AND parent.asset_key <> assets.asset_key
        AND list_contains(assets.parents, parent.asset_key)
) AS unhealthy_parents
FROM assets JOIN health USING (asset_key) LEFT JOIN freshness USING (asset_key)
