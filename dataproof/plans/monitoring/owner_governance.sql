-- Each team's assets that fall short of a standard.
WITH current_results AS (
    SELECT * FROM check_history
    QUALIFY row_number() OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at DESC, result_id DESC
    ) = 1
)
SELECT
    coalesce(nullif(lower(trim(owner, ' ')), ''), 'unowned') AS team,
    count(DISTINCT asset_key) AS assets,
    count(DISTINCT asset_key) FILTER (description IS NULL OR description = '') AS undocumented,
    count(DISTINCT asset_key) FILTER (max_lag_minutes IS NULL AND deadline_cron IS NULL)
        AS without_freshness_rule,
    count(*) FILTER (check_name IS NULL) AS unchecked,
    count(DISTINCT asset_key) FILTER (NOT passed) AS failing,
    avg(passed::INT) AS pass_rate
FROM assets LEFT JOIN current_results USING (asset_key)
GROUP BY team
