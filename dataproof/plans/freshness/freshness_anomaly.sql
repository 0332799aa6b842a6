-- Each asset's silence against the median and spread of its past gaps, taken in microseconds.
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
        max(updated_at) AS last_update,
        count(gap) AS gap_count,
        if(gap_count >= 5, max(middle), NULL) AS usual,
        usual + 3 * 1.4826 * median(abs(gap - middle)) AS allowed
    FROM (SELECT *, median(gap::DOUBLE) OVER (PARTITION BY asset_key) AS middle FROM spaced)
    GROUP BY asset_key
)
SELECT
    asset_key,
    last_update,
    coalesce(gap_count, 0) AS gaps,
    usual / 1e6 AS median_gap_seconds,
    allowed / 1e6 AS allowed_seconds,
    CASE
        WHEN last_update IS NULL THEN 'never_updated'
        WHEN gap_count < 5 THEN 'insufficient_history'
        WHEN epoch_us(TIMESTAMP '2024-01-30 12:00:00') - epoch_us(last_update) > allowed THEN 'late'
        ELSE 'on_time'
    END AS status,
    status IN ('insufficient_history', 'on_time') AS passed
FROM assets LEFT JOIN learned USING (asset_key)
