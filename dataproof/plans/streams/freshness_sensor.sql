-- The moments at which each asset turns fresh or stale.
WITH limits AS (
    SELECT *, to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS max_age FROM assets
),
updates AS (
    SELECT DISTINCT asset_key, event_time::TIMESTAMP AS last_update
    FROM asset_events
    WHERE event_type = 'materialized' AND received_at <= event_time + INTERVAL 1 HOUR
),
neighbours AS (
    SELECT *, lag(last_update) OVER in_order AS earlier, lead(last_update) OVER in_order AS later
    FROM updates JOIN limits USING (asset_key)
    WINDOW in_order AS (PARTITION BY asset_key ORDER BY last_update)
)
SELECT * FROM (
    SELECT asset_key, last_update AS changed_at, 'fresh' AS status, last_update
    FROM neighbours
    WHERE earlier IS NULL OR earlier + max_age < last_update
    UNION ALL
    SELECT asset_key, last_update + max_age, 'stale', last_update
    FROM neighbours
    WHERE later IS NULL OR last_update + max_age < later
)
WHERE changed_at < TIMESTAMP '2024-01-30 12:00:00'
