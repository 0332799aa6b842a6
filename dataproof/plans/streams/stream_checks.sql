-- Three row checks on each hour's timely events.
WITH hourly AS (
    SELECT
        date_trunc('hour', event_time::TIMESTAMP) AS window_start,
        count(*) AS total_count,
        count(*) FILTER (asset_key IS NULL) AS asset_key_not_null,
        count(*) FILTER (event_type NOT IN ('queued', 'started', 'materialized', 'failed'))
            AS event_type_accepted,
        count(*) FILTER (row_count < 0) AS row_count_not_negative
    FROM (SELECT DISTINCT * FROM asset_events)
    WHERE received_at <= event_time + INTERVAL 1 HOUR
    GROUP BY window_start
)
SELECT window_start, check_name, total_count, failed_count, failed_count = 0 AS passed
FROM (
    UNPIVOT hourly ON COLUMNS(* EXCLUDE (window_start, total_count))
    INTO NAME check_name VALUE failed_count
)
