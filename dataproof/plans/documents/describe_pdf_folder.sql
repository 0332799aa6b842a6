-- What the offline stand-in makes of each top-level PDF.
WITH openings AS (
    SELECT
        path,
        ifnull(array_to_string([ifnull(p, '') FOR p IN page_texts[:5]], chr(10)), '') AS text
    FROM deck_files
    WHERE regexp_full_match(path, 'slides/[^/.][^/]*') AND path LIKE '%.pdf'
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
    strlen(excerpt)::INT AS excerpt_bytes,
    if(excerpt = '', 0, least(excerpt_bytes % 4 + 1, 3)) AS attempts,
    if(excerpt = '', 'empty', if(excerpt_bytes % 4 = 3, 'failed', 'generated')) AS status,
    if(status = 'generated', printf(E'[%s]\nExplore %s.', path[8:], path[8:]), NULL) AS entry
FROM excerpts
