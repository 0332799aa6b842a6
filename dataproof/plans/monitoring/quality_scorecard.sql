-- Pass rates at four grains.
SELECT
    ['asset_dimension', 'asset', 'dimension', 'overall'][grouping(asset, aspect) + 1] AS grain,
    coalesce(asset, '*') AS asset_key,
    coalesce(aspect, '*') AS dimension,
    count(*) AS results,
    count(*) FILTER (passed) AS passed_results,
    avg(passed::INT) AS pass_rate
FROM (
    SELECT DISTINCT
        result_id, asset_key AS asset, coalesce(dimension, 'unassigned') AS aspect, passed
    FROM check_history
)
GROUP BY CUBE (asset, aspect)
