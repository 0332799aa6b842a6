-- Each asset's allowed age against the median and spread of its past gaps.
WITH updates AS (
    SELECT DISTINCT asset_key, event_time::TIMESTAMP AS updated_at
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
),
spaced AS (
    SELECT *, epoch_us(updated_at)
        - epoch_us(lag(updated_at) OVER (PARTITION BY asset_key ORDER BY updated_at)) AS gap
    FROM updates
),
learned AS (
    SELECT
        asset_key,
        count(gap) AS gap_count,
        if(gap_count >= 5, max(middle), NULL) AS usual,
        usual + 3 * 1.4826 * median(abs(gap - middle)) AS allowed
    FROM (SELECT *, median(gap::DOUBLE) OVER (PARTITION BY asset_key) AS middle FROM spaced)
    GROUP BY asset_key
)
SELECT
    asset_key,
    max_lag_minutes,
    usual / 1e6 / 60 AS median_gap_minutes,
    ceil(greatest(allowed / 1e6 / 60, median_gap_minutes + median_gap_minutes * 0.1))::BIGINT
        AS suggested_lag_minutes,
    CASE
        WHEN coalesce(max_lag_minutes, 0) <= 0 THEN 'unset'
        WHEN max_lag_minutes < median_gap_minutes THEN 'too_tight'
        WHEN max_lag_minutes < 2 * median_gap_minutes THEN 'good'
        ELSE 'too_loose'
    END AS fit
FROM assets JOIN learned USING (asset_key)
WHERE usual IS NOT NULL
