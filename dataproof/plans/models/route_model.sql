-- The model with the best mean score for each task.
SELECT *, count(*) OVER (PARTITION BY task) AS candidates
FROM (
    SELECT
        task,
        model,
        count(*) AS scored_calls,
        avg(quality) AS mean_quality,
        avg(cost_micros) AS mean_cost_micros,
        avg(latency_ms) AS mean_latency_ms,
        mean_quality - mean_cost_micros / 100000 - mean_latency_ms / 50000 AS score
    FROM model_calls
    WHERE isfinite(quality) AND quality BETWEEN 0 AND 1
        AND task IS NOT NULL AND cost_micros IS NOT NULL AND latency_ms IS NOT NULL
    GROUP BY task, model
)
QUALIFY row_number() OVER (PARTITION BY task ORDER BY score::DECIMAL(38, 9) DESC, model) = 1
