-- Each asset's stale stretches: the one that ends at each update, and the one that ends the audit.
WITH updates AS (
    SELECT DISTINCT asset_key, event_time::TIMESTAMP AS updated_at
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
),
limits AS (
    SELECT *, to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS max_age FROM assets
),
audited AS (
    SELECT
        asset_key,
        max_age,
        greatest(created_at::TIMESTAMP, TIMESTAMP '2023-12-04') AS starts,
        TIMESTAMP '2024-01-30 12:00:00' AS ends
    FROM limits
    WHERE starts < ends
),
stretches AS (
    SELECT *, greatest(0, epoch_us(updated_at) - epoch_us(greatest(
        starts, lag(updated_at) OVER (PARTITION BY asset_key ORDER BY updated_at) + max_age
    ))) AS stale
    FROM (FROM updates UNION SELECT asset_key, ends FROM audited) JOIN audited USING (asset_key)
)
SELECT
    asset_key,
    1 - sum(stale) / (epoch_us(ends) - epoch_us(starts)) AS fresh_share,
    count(*) FILTER (stale > 0) AS breaches,
    max(stale) / 1e6 AS longest_breach_seconds
FROM stretches
GROUP BY asset_key, starts, ends
