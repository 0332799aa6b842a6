-- The queued events without an answer within 15 minutes.
WITH counted AS (
    SELECT DISTINCT *
    FROM asset_events
    WHERE run_id IS NOT NULL AND received_at <= event_time + INTERVAL 1 HOUR
)
SELECT event_id, run_id, asset_key, event_time::TIMESTAMP AS queued_at
FROM counted AS queued
WHERE event_type = 'queued'
    AND event_time + INTERVAL 15 MINUTE < (SELECT max(event_time) FROM counted)
    AND NOT EXISTS (
        FROM counted AS answer
        WHERE answer.run_id = queued.run_id
            AND answer.event_type IN ('started', 'materialized', 'failed', 'canceled')
            AND answer.event_time >= queued.event_time
            AND answer.event_time <= queued.event_time + INTERVAL 15 MINUTE
    )
