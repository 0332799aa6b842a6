-- The runs in the queue at every full hour.
WITH runs AS (
    SELECT
        min(event_time::TIMESTAMP) FILTER (event_type = 'queued') AS entered_at,
        coalesce(
            min(event_time::TIMESTAMP)
                FILTER (event_type IN ('started', 'materialized', 'failed', 'canceled')),
            'infinity'
        ) AS left_at
    FROM asset_events
    WHERE run_id IS NOT NULL
    GROUP BY run_id
)
SELECT
    at_hour,
    count(entered_at) AS waiting_runs,
    count(*) FILTER (entered_at < at_hour - INTERVAL 15 MINUTE) AS overdue_runs,
    min(entered_at) AS oldest_queued_at
FROM generate_series(TIMESTAMP '2023-12-04', TIMESTAMP '2024-01-30 12:00:00', INTERVAL 1 HOUR)
    AS calendar (at_hour)
LEFT JOIN runs ON entered_at <= at_hour AND left_at > at_hour
GROUP BY at_hour
