-- Each check's current result, last pass and last failure.
SELECT
    asset_key, check_name, result_id, evaluated_at::TIMESTAMP AS evaluated_at, severity, passed,
    max(evaluated_at::TIMESTAMP) FILTER (passed) OVER results AS last_passed_at,
    max(evaluated_at::TIMESTAMP) FILTER (NOT passed) OVER results AS last_failed_at
FROM check_history
WINDOW results AS (PARTITION BY asset_key, check_name)
QUALIFY row_number() OVER (results ORDER BY evaluated_at DESC, result_id DESC) = 1
