-- The longest path to each asset that no cycle feeds.
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent, child
    FROM (SELECT unnest(parents) AS parent, asset_key AS child FROM assets)
    WHERE parent <> child AND parent IN (SELECT asset_key FROM assets)
),
reaches (source, node) AS (
    FROM edges
    UNION
    SELECT source, child FROM reaches JOIN edges ON parent = node
),
cyclic AS (SELECT node FROM reaches WHERE source = node),
classed AS (
    SELECT asset_key, CASE
        WHEN asset_key IN (FROM cyclic) THEN 'on_cycle'
        WHEN asset_key IN (SELECT node FROM reaches WHERE source IN (FROM cyclic))
            THEN 'after_cycle'
        ELSE 'ok'
    END AS status
    FROM assets
),
depths (asset_key, depth) AS (
    SELECT asset_key, 0 FROM classed WHERE status = 'ok'
    UNION
    SELECT child, depth + 1
    FROM depths JOIN edges ON parent = depths.asset_key JOIN classed ON classed.asset_key = child
    WHERE status = 'ok'
)
SELECT asset_key, status, max(depth) AS stage
FROM classed LEFT JOIN depths USING (asset_key)
GROUP BY asset_key, status
