-- Each asset's last update against the morning's deadline.
WITH latest AS (
    SELECT asset_key, max(event_time)::TIMESTAMP AS last_update
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY asset_key
)
SELECT
    asset_key,
    TIMESTAMP '2024-01-30 09:00:00' AS deadline,
    last_update,
    coalesce(last_update >= deadline - INTERVAL 3 HOUR, false) AS passed
FROM assets LEFT JOIN latest USING (asset_key)
