-- What the offline stand-in makes of each request's prompt.
SELECT
    request_id,
    least(size % 4 + 1, 3)::INT AS attempts,
    if(size % 4 = 3 OR size % 25 = 0, 'failed', 'generated') AS status,
    if(status = 'generated', 'Explore ' || size || ' bytes.', NULL) AS response
FROM (SELECT request_id, strlen(arg_min(prompt, call_id)) AS size FROM model_calls GROUP BY ALL)
