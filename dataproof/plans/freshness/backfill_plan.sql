-- The daily partitions that are missing or older than a parent's.
WITH builds AS (
    SELECT asset_key, partition_date, max(event_time)::TIMESTAMP AS built_at
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY asset_key, partition_date
),
owed AS (
    SELECT child.asset_key, partition_date, max(built_at) AS parent_built_at
    FROM (SELECT *, unnest(parents) AS parent FROM assets WHERE delivery_period = 'day') AS child
    JOIN builds ON builds.asset_key = parent
    WHERE parent <> child.asset_key AND partition_date >= created_at::DATE
    GROUP BY child.asset_key, partition_date
)
SELECT
    asset_key, partition_date, built_at, parent_built_at,
    if(built_at IS NULL, 'missing', 'outdated') AS reason
FROM owed LEFT JOIN builds USING (asset_key, partition_date)
WHERE built_at IS NULL OR built_at < parent_built_at
