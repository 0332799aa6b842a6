-- Each asset's status by the current results of its checks.
WITH current_results AS (
    SELECT * FROM check_history
    QUALIFY row_number() OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at DESC, result_id DESC
    ) = 1
)
SELECT
    asset_key,
    owner,
    is_external,
    count(check_name) AS checks,
    count(*) FILTER (NOT passed AND severity = 'ERROR') AS failing_errors,
    count(*) FILTER (NOT passed AND severity <> 'ERROR') AS failing_warnings,
    max(evaluated_at)::TIMESTAMP AS last_evaluated,
    CASE
        WHEN checks = 0 THEN 'unknown'
        WHEN failing_errors > 0 THEN 'unhealthy'
        WHEN failing_warnings > 0 THEN 'warning'
        ELSE 'healthy'
    END AS status
FROM assets LEFT JOIN current_results USING (asset_key)
GROUP BY asset_key, owner, is_external
