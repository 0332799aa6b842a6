-- The runs of failed results. Results with as many passes before them belong together.
SELECT
    first(result_id ORDER BY evaluated_at, result_id) AS first_result_id,
    min(evaluated_at)::TIMESTAMP AS opened_at,
    asset_key,
    check_name,
    count(*) FILTER (NOT passed) AS failed_results,
    bool_or(NOT passed AND severity = 'ERROR') AS had_error,
    max(evaluated_at::TIMESTAMP) FILTER (passed) AS closed_at,
    (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS recovery_seconds
FROM (
    SELECT *, sum(passed::INT) OVER (
        PARTITION BY asset_key, check_name ORDER BY evaluated_at, result_id
    ) - passed::INT AS passes_before
    FROM (SELECT DISTINCT * FROM check_history)
)
GROUP BY asset_key, check_name, passes_before
HAVING failed_results > 0
