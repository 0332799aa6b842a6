-- Each team's runs of failed results and the time that it took to end them.
WITH numbered AS (
    SELECT *, sum(passed::INT) OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at, result_id
    ) - passed::INT AS passes_before
    FROM (SELECT DISTINCT * FROM check_history)
),
failing_runs AS (
    SELECT
        asset_key,
        min(evaluated_at)::TIMESTAMP AS opened_at,
        bool_or(NOT passed AND severity = 'ERROR') AS had_error,
        (max(epoch_us(evaluated_at)) FILTER (passed) - epoch_us(opened_at)) // 1000000 AS recovery
    FROM numbered
    GROUP BY asset_key, check_name, passes_before
    HAVING NOT bool_and(passed)
)
SELECT
    coalesce(nullif(lower(trim(owner, ' ')), ''), 'unowned') AS team,
    count(*) AS incidents,
    count(*) FILTER (had_error) AS blocking_incidents,
    count(*) FILTER (recovery IS NULL) AS open_incidents,
    min(opened_at) FILTER (recovery IS NULL) AS oldest_open_since,
    avg(recovery) AS mean_recovery_seconds,
    max(recovery) AS longest_recovery_seconds
FROM failing_runs JOIN assets USING (asset_key)
GROUP BY team
