-- The outcome and cost of requests, by the day and model of their final attempt.
WITH attempts AS (
    SELECT * FROM model_calls
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY call_id DESC) = 1
),
finals AS (
    SELECT *, sum(cost_micros) OVER (PARTITION BY request_id) AS cost, coalesce(
        rtrim(reply, chr(10)) <> ''
        AND NOT contains(reply, 'Error:')
        AND NOT regexp_matches(reply, '(^|\n)ERROR:'),
        false
    ) AS accepted
    FROM attempts
    QUALIFY attempt = max(attempt) OVER (PARTITION BY request_id)
)
SELECT
    called_at::DATE AS run_date,
    model,
    count(*) AS requests,
    count(*) FILTER (accepted) AS generated_count,
    count(*) FILTER (NOT accepted) AS failed_count,
    count(*) FILTER (attempt > 1) AS retried_count,
    coalesce(sum(cost), 0)::BIGINT AS cost_micros
FROM finals
GROUP BY run_date, model
