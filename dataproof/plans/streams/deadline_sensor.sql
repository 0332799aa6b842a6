-- Each watched asset's last update in the three hours up to each morning's deadline.
WITH due AS (
    SELECT asset_key, deadline
    FROM assets, generate_series(
        TIMESTAMP '2023-12-04 09:00:00', TIMESTAMP '2024-01-30 09:00:00', INTERVAL 1 DAY
    ) AS calendar (deadline)
    WHERE deadline_cron = '0 9 * * *' AND deadline >= created_at
)
SELECT
    due.asset_key,
    deadline,
    max(event_time)::TIMESTAMP AS last_update,
    last_update IS NOT NULL AS passed
FROM due LEFT JOIN asset_events
    ON due.asset_key = asset_events.asset_key
    AND event_type = 'materialized'
    AND received_at <= event_time + INTERVAL 1 HOUR
    AND event_time::TIMESTAMP BETWEEN deadline - INTERVAL 3 HOUR AND deadline
GROUP BY due.asset_key, deadline
