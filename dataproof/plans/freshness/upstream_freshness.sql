-- Each asset's direct parents that are not fresh.
WITH latest AS (
    SELECT asset_key, max(event_time)::TIMESTAMP AS last_update
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY asset_key
),
limits AS (
    SELECT *, to_minutes(if(max_lag_minutes > 0, max_lag_minutes, 15)) AS max_age FROM assets
),
fresh AS (
    SELECT asset_key
    FROM limits JOIN latest USING (asset_key)
    WHERE last_update + max_age >= TIMESTAMP '2024-01-30 12:00:00'
),
listed AS (
    SELECT DISTINCT *, parent NOT IN (FROM fresh) AS stale
    FROM (SELECT asset_key, unnest(parents) AS parent FROM assets)
    WHERE parent IS NOT NULL
)
SELECT
    asset_key,
    count(*) AS parent_count,
    count(*) FILTER (stale) AS stale_parents,
    min(parent) FILTER (stale) AS first_stale_parent,
    stale_parents = 0 AS passed
FROM listed
GROUP BY asset_key
