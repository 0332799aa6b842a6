-- The non-zero components of each issue's hashed words, scaled to length 1.
WITH objects AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM issue_responses
),
issues AS (
    SELECT
        issue_id, response_id, repo, fetched_at::TIMESTAMP AS fetched_at,
        doc ->> '$.title' AS title,
        if(json_type(doc, '$.body') = 'VARCHAR', doc ->> '$.body', NULL) AS body,
        if(json_type(doc, '$.state') = 'VARCHAR', doc ->> '$.state', NULL) AS state
    FROM objects
    WHERE json_type(doc, '$.title') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
digests AS (
    SELECT issue_id, md5(lower(
        unnest(regexp_extract_all(concat_ws(' ', title, body), '[\p{L}\p{N}]+'))
    )) AS digest
    FROM issues
),
sums AS (
    SELECT
        issue_id,
        ('0x' || digest[1:2])::INT % 64 AS component,
        sum(if(('0x' || digest[3:4])::INT % 2 = 0, 1, -1))::DOUBLE AS total
    FROM digests
    GROUP BY issue_id, component
)
SELECT issue_id, component, total / sqrt(sum(total * total) OVER (PARTITION BY issue_id)) AS weight
FROM sums
WHERE total <> 0
