-- What each asset's events within its limit say about its state.
WITH limits AS (
    SELECT *, to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS max_age FROM assets
)
SELECT limits.asset_key, max(event_time)::TIMESTAMP AS last_event_time, CASE
    WHEN bool_or(event_type = 'materialized') THEN 'fresh'
    WHEN count(event_id) = 0 THEN 'not_run'
    ELSE replace(last(event_type ORDER BY event_time, event_id), 'started', 'running')
END AS cause
FROM limits LEFT JOIN asset_events
    ON limits.asset_key = asset_events.asset_key
    AND event_type IN ('queued', 'started', 'materialized', 'failed')
    AND event_time::TIMESTAMP <= TIMESTAMP '2024-01-30 12:00:00'
    AND event_time::TIMESTAMP + max_age >= TIMESTAMP '2024-01-30 12:00:00'
GROUP BY limits.asset_key
