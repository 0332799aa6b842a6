-- The owed days and weeks without an update.
WITH updates AS (
    SELECT DISTINCT asset_key, event_time::TIMESTAMP AS updated_at
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
),
periods AS (
    SELECT delivery_period, starts, starts + to_days(days) AS ends
    FROM (VALUES ('day', 1), ('week', 7)) AS kinds (delivery_period, days),
        generate_series(TIMESTAMP '2023-12-04', TIMESTAMP '2024-01-30', to_days(days)) AS t (starts)
    WHERE ends <= TIMESTAMP '2024-01-30 12:00:00'
)
SELECT asset_key, delivery_period, starts::DATE AS period_start
FROM assets JOIN periods USING (delivery_period)
WHERE starts >= created_at AND NOT EXISTS (
    FROM updates
    WHERE updates.asset_key = assets.asset_key AND updated_at >= starts AND updated_at < ends
)
