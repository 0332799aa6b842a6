-- The replica's positions that are more than 100 m from the truth.
-- Parquet statistics leave out NaN, so a range test alone can be optimized away.
WITH compared AS (
    SELECT
        a.user_id,
        b.user_id IS NOT NULL AS has_truth,
        coalesce(isfinite(a.lat + a.lon) AND abs(a.lat) <= 90 AND abs(a.lon) <= 180, false)
            AS a_valid,
        coalesce(isfinite(b.lat + b.lon) AND abs(b.lat) <= 90 AND abs(b.lon) <= 180, false)
            AS b_valid,
        CASE WHEN a_valid AND b_valid THEN 2 * 6371008.8 * asin(sqrt(least(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2),
            1
        ))) END AS distance_m
    FROM user_replica AS a LEFT JOIN app_users AS b ON a.user_id = b.user_id
)
SELECT
    user_id,
    CASE
        WHEN NOT has_truth THEN 'no_truth'
        WHEN a_valid <> b_valid THEN 'one_sided'
        WHEN distance_m > 100 THEN 'too_far'
    END AS reason,
    distance_m
FROM compared
WHERE reason IS NOT NULL
