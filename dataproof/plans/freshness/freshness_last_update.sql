-- Each asset's age against a limit of 15 minutes.
WITH latest AS (
    SELECT asset_key, max(event_time)::TIMESTAMP AS last_update
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY asset_key
)
SELECT
    asset_key,
    last_update,
    (epoch_us(TIMESTAMP '2024-01-30 12:00:00') - epoch_us(last_update)) // 1000000 AS age_seconds,
    coalesce(last_update >= TIMESTAMP '2024-01-30 11:45:00', false) AS passed
FROM assets LEFT JOIN latest USING (asset_key)
