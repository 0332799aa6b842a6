-- The outcomes, timings and most common failure of each asset's runs.
WITH logged AS (
    SELECT *, epoch_us(event_time) AS micros
    FROM asset_events
    WHERE asset_key IS NOT NULL AND run_id IS NOT NULL
        AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
),
single_runs AS (
    SELECT
        asset_key,
        run_id,
        min(micros) FILTER (event_type = 'queued') AS queued,
        min(micros) FILTER (event_type = 'started') AS started,
        min(micros) FILTER (event_type = 'materialized') AS updated,
        bool_or(event_type = 'failed') AS had_failure,
        bool_or(event_type = 'canceled') AS was_canceled
    FROM logged
    GROUP BY asset_key, run_id
),
failures AS (
    SELECT asset_key, message AS top_failure
    FROM logged JOIN single_runs USING (asset_key, run_id)
    WHERE event_type = 'failed' AND message IS NOT NULL AND updated IS NULL
    GROUP BY asset_key, message
    QUALIFY row_number()
        OVER (PARTITION BY asset_key ORDER BY count(DISTINCT run_id) DESC, message) = 1
)
SELECT
    asset_key,
    count(*) AS runs,
    count(updated) AS succeeded_runs,
    count(*) FILTER (updated IS NULL AND had_failure) AS failed_runs,
    count(*) FILTER (updated IS NULL AND NOT had_failure AND was_canceled) AS canceled_runs,
    runs - succeeded_runs - failed_runs - canceled_runs AS unfinished_runs,
    avg(started - queued) / 1e6 AS mean_wait_seconds,
    avg(updated - started) / 1e6 AS mean_run_seconds,
    top_failure
FROM single_runs LEFT JOIN failures USING (asset_key)
GROUP BY asset_key, top_failure
