-- The verdict on each logged reply.
SELECT
    call_id,
    CASE
        WHEN text = '' OR contains(text, 'Error:') THEN 'retry'
        WHEN regexp_matches(text, '(^|\n)ERROR:') THEN 'failed'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', text, NULL) AS description
FROM (SELECT call_id, rtrim(coalesce(reply, ''), chr(10)) AS text FROM model_calls)
