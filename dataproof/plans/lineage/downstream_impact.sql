-- The assets that each asset reaches, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent, child
    FROM (SELECT unnest(parents) AS parent, asset_key AS child FROM assets)
    WHERE parent <> child AND parent IN (SELECT asset_key FROM assets)
),
walks (source, node, hops) USING KEY (source, node) AS (
    SELECT asset_key, asset_key, 0 FROM assets
    UNION ALL
    SELECT frontier.source, child, min(frontier.hops) + 1
    FROM walks AS frontier
    JOIN edges ON parent = frontier.node
    ANTI JOIN recurring.walks AS known ON known.source = frontier.source AND known.node = child
    GROUP BY frontier.source, child
)
SELECT
    source AS asset_key,
    count(*) FILTER (hops = 1) AS children,
    count(*) - 1 AS descendants,
    max(hops) AS max_hops
FROM walks
GROUP BY source
