-- The loads under half or over twice the median of the seven before them.
SELECT *, if(row_count < baseline, 'low', 'high') AS direction
FROM (
    SELECT
        event_id, asset_key, event_time::TIMESTAMP AS event_time, row_count,
        quantile_disc(row_count, 0.5) OVER earlier AS baseline
    FROM (SELECT DISTINCT * FROM asset_events)
    WHERE event_type = 'materialized' AND asset_key IS NOT NULL AND row_count >= 0
    WINDOW earlier AS (
        PARTITION BY asset_key ORDER BY event_time, event_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 7
)
WHERE 2 * row_count::HUGEINT < baseline OR row_count > 2 * baseline::HUGEINT
