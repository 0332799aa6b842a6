-- The nearest asset with a failing blocking check above each asset.
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent, child
    FROM (SELECT unnest(parents) AS parent, asset_key AS child FROM assets)
    WHERE parent <> child AND parent IN (SELECT asset_key FROM assets)
),
current_results AS (
    SELECT * FROM check_history
    QUALIFY row_number() OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at DESC, result_id DESC
    ) = 1
),
walks (source, node, hops) USING KEY (source, node) AS (
    SELECT DISTINCT asset_key, asset_key, 0
    FROM current_results
    WHERE NOT passed AND severity = 'ERROR'
    UNION ALL
    SELECT frontier.source, child, min(frontier.hops) + 1
    FROM walks AS frontier
    JOIN edges ON parent = frontier.node
    ANTI JOIN recurring.walks AS known ON known.source = frontier.source AND known.node = child
    GROUP BY frontier.source, child
)
SELECT node AS asset_key, source AS blocked_by, hops
FROM walks
WHERE hops > 0
QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, source) = 1
