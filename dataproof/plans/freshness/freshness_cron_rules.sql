-- Each asset's last update against the latest tick of its own cron rule.
WITH latest AS (
    SELECT asset_key, max(event_time)::TIMESTAMP AS last_update
    FROM asset_events
    WHERE event_type = 'materialized' AND event_time <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY asset_key
),
rules AS (
    SELECT DISTINCT
        deadline_cron AS cron, regexp_split_to_array(trim(deadline_cron, ' '), ' +') AS f
    FROM assets
    WHERE len(f) = 5
),
items AS (
    SELECT cron, place, lowest, highest, unnest(string_split(f[place], ',')) AS item
    FROM rules, (VALUES (1, 0, 59), (2, 0, 23), (3, 1, 31), (4, 1, 12), (5, 0, 7))
        AS bounds (place, lowest, highest)
),
ranges AS (
    SELECT
        *,
        string_split(split_part(item, '/', 1), '-') AS ends,
        coalesce(try_cast(ends[1] AS HUGEINT), lowest) AS low,
        coalesce(try_cast(ends[-1] AS HUGEINT), highest) AS high,
        coalesce(try_cast(split_part(item, '/', 2) AS HUGEINT), 1) AS step
    FROM items
    QUALIFY bool_and(
        regexp_full_match(item, '[0-9]+|(\*|[0-9]+-[0-9]+)(/[0-9]+)?')
        AND lowest <= low AND low <= high AND high <= highest AND step > 0
    ) OVER (PARTITION BY cron)
),
allowed AS (
    SELECT
        cron,
        list(n) FILTER (place = 1) AS at_minutes,
        list(n) FILTER (place = 2) AS at_hours,
        list(n) FILTER (place = 3) AS on_days,
        list(n) FILTER (place = 4) AS in_months,
        list(n % 7) FILTER (place = 5) AS on_weekdays
    FROM ranges, range(60) AS numbers (n)
    WHERE n BETWEEN low AND high AND (n - low) % step = 0
    GROUP BY cron
),
firing_days AS (
    SELECT cron, at_hours, at_minutes, date
    FROM allowed JOIN rules USING (cron),
        generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY)
            AS dates (date)
    WHERE month(date) IN in_months AND if(
        f[3] LIKE '*%' OR f[5] LIKE '*%',
        day(date) IN on_days AND dayofweek(date) IN on_weekdays,
        day(date) IN on_days OR dayofweek(date) IN on_weekdays
    )
),
deadlines AS (
    SELECT cron AS deadline_cron, max(date + to_hours(h) + to_minutes(m)) AS deadline
    FROM firing_days, unnest(at_hours) AS hs (h), unnest(at_minutes) AS ms (m)
    WHERE date + to_hours(h) + to_minutes(m) <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY cron
)
SELECT asset_key, deadline, last_update, CASE
    WHEN deadline IS NULL THEN 'invalid_rule'
    WHEN last_update >= deadline - INTERVAL 3 HOUR THEN 'fresh'
    ELSE 'stale'
END AS status
FROM assets LEFT JOIN deadlines USING (deadline_cron) LEFT JOIN latest USING (asset_key)
WHERE deadline_cron IS NOT NULL
