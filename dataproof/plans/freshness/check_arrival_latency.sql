-- Each asset's events that were received more than an hour late.
SELECT
    asset_key,
    count(*) AS total_count,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS failed_count,
    max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds,
    failed_count = 0 AS passed
FROM (SELECT DISTINCT * FROM asset_events)
WHERE asset_key IS NOT NULL
GROUP BY asset_key
