-- What each tick of a quarter-hourly clock knows of the log and of the assets' freshness.
WITH ticks AS (
    SELECT tick AS checked_at,
        (SELECT max(received_at) FROM asset_events WHERE received_at <= tick) AS last_received_at
    FROM generate_series(TIMESTAMP '2023-12-04', TIMESTAMP '2024-01-31', INTERVAL 15 MINUTE)
        AS clock (tick)
),
spells AS (
    SELECT asset_key, greatest(created_at, event_time, received_at) AS since,
        event_time + to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS until
    FROM asset_events JOIN assets USING (asset_key)
    WHERE event_type = 'materialized'
)
SELECT *, ifnull(last_received_at >= checked_at - INTERVAL 15 MINUTE, false) AS log_alive,
    (SELECT count(*) FROM assets WHERE created_at <= checked_at)
        - (SELECT count(DISTINCT asset_key) FROM spells WHERE checked_at BETWEEN since AND until)
        AS stale_assets
FROM ticks
