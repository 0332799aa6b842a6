-- The stale assets that each stale root reaches through stale assets.
WITH RECURSIVE latest AS (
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
stale AS (FROM assets ANTI JOIN fresh USING (asset_key)),
edges AS (
    SELECT DISTINCT parent, child
    FROM (SELECT unnest(parents) AS parent, asset_key AS child FROM stale)
    WHERE parent <> child AND parent IN (SELECT asset_key FROM stale)
),
walks (source, node, hops) USING KEY (source, node) AS (
    SELECT asset_key, asset_key, 0 FROM stale ANTI JOIN edges ON child = asset_key
    UNION ALL
    SELECT frontier.source, child, min(frontier.hops) + 1
    FROM walks AS frontier
    JOIN edges ON parent = frontier.node
    ANTI JOIN recurring.walks AS known ON known.source = frontier.source AND known.node = child
    GROUP BY frontier.source, child
)
SELECT node AS asset_key, source AS root_key, hops FROM walks
