-- What the offline stand-in makes of each file.
WITH openings AS (
    SELECT
        path,
        CASE WHEN path LIKE '%.pdf' THEN 'pdf' WHEN path LIKE '%.md' THEN 'markdown' END AS known,
        CASE known
            WHEN 'pdf' THEN
                ifnull(array_to_string([ifnull(p, '') FOR p IN page_texts[:5]], chr(10)), '')
            WHEN 'markdown' THEN
                coalesce(array_to_string(string_split(content, chr(10))[15:], chr(10)), '')
        END AS text
    FROM deck_files
),
excerpts AS (
    SELECT *, rtrim(
        if(strlen(text) <= 10000, text, text[:list_max([
            length FOR length IN range(2500, 10001) IF strlen(text[:length]) <= 10000
        ])]),
        chr(10)
    ) AS excerpt
    FROM openings
)
SELECT
    path,
    coalesce(known, 'unsupported') AS kind,
    excerpt,
    CASE
        WHEN known IS NULL THEN 'unsupported'
        WHEN excerpt = '' THEN 'empty'
        WHEN strlen(excerpt) % 4 = 3 THEN 'failed'
        ELSE 'generated'
    END AS status,
    if(excerpt <> '', least(strlen(excerpt) % 4 + 1, 3), 0)::INT AS attempts,
    if(status = 'generated', 'Explore ' || string_split(path, '/')[-1] || '.', NULL) AS description
FROM excerpts
