-- How each accepted reply meets the house style.
WITH accepted AS (
    SELECT call_id, regexp_replace(reply, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text
    FROM model_calls
    WHERE coalesce(
        rtrim(reply, chr(10)) <> ''
        AND NOT contains(reply, 'Error:')
        AND NOT regexp_matches(reply, '(^|\n)ERROR:'),
        false
    )
)
SELECT
    call_id,
    len(regexp_extract_all(text, '[.!?]+([[:space:]]|$)'))::INT
        + regexp_matches(text, '[^.!?]$')::INT AS sentences,
    regexp_matches(text, '^(Learn how|Explore|See how|Discover) ') AS has_opener,
    regexp_matches(text, '["“”]') AS has_quotes,
    sentences IN (1, 2) AND has_opener AND NOT has_quotes AS passed
FROM accepted
