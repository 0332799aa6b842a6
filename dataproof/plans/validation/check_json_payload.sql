-- The responses that are malformed or lack a well-typed required field.
WITH required (place, field, types) AS (
    VALUES
        (1, 'number', ['BIGINT', 'UBIGINT']), (2, 'title', ['VARCHAR']), (3, 'state', ['VARCHAR']),
        (4, 'comments', ['BIGINT', 'UBIGINT']), (5, 'user.login', ['VARCHAR'])
),
objects AS (
    SELECT *
    FROM (SELECT response_id, if(json_valid(payload), payload, NULL) AS doc FROM issue_responses)
    WHERE json_type(doc) = 'OBJECT'
        AND (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(doc))
),
members AS (
    SELECT *, nullif(json_type(doc, '$.' || field), 'NULL') AS found FROM objects, required
)
SELECT
    response_id,
    'invalid' AS problem,
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (found IS NULL), '') AS missing_fields,
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (found IS NOT NULL), '')
        AS mistyped_fields
FROM members
WHERE found IS NULL OR NOT list_contains(types, found)
GROUP BY response_id
UNION ALL
SELECT response_id, 'malformed', NULL, NULL
FROM issue_responses ANTI JOIN objects USING (response_id)
