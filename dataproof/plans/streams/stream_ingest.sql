-- The distinct events of each day and destination.
SELECT
    event_time::DATE AS event_date,
    if(
        asset_key IS NOT NULL AND event_type IN ('queued', 'started', 'materialized', 'failed'),
        'landed', 'quarantine'
    ) AS destination,
    count(*) AS events,
    count(DISTINCT asset_key) AS assets,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events,
    min(event_id) AS first_event_id,
    max(event_id) AS last_event_id
FROM (SELECT DISTINCT * FROM asset_events)
GROUP BY event_date, destination
