-- Each issue as its latest usable response shows it.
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
        AND (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(doc))
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM issues
